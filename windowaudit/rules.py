"""Rules for auditing feed completeness."""

from dataclasses import dataclass

from windowaudit.functions.time import MINUTE_MS


@dataclass(frozen=True)
class AuditRules:
    """The expectations that a feed is audited against.

    Attributes:
        window_ms: tumbling window length. Windows are epoch-aligned and end-exclusive.
        delay_ms: watermark delay behind the maximum event time seen.
        expected: expected number of events per key and window.
        tolerated_excess: number of events allowed above ``expected`` before a key is flagged as flooding.
    """

    window_ms: int = MINUTE_MS
    delay_ms: int = MINUTE_MS
    expected: int = 3
    tolerated_excess: int = 1

    def __post_init__(self) -> None:
        for name, minimum in (
            ("window_ms", 1),
            ("delay_ms", 0),
            ("expected", 1),
            ("tolerated_excess", 0),
        ):
            if getattr(self, name) < minimum:
                raise ValueError(
                    f"{name} must be at least {minimum}, got {getattr(self, name)}"
                )

    @property
    def cap(self) -> int:
        """The maximum number of events allowed per key and window."""
        return self.expected + self.tolerated_excess


DEFAULT_RULES = AuditRules()
