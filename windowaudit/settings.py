"""Settings files: ``name: value`` or ``name = value`` lines, with ``#`` comments."""

import configparser
import logging
import posixpath
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields, replace
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from windowaudit import storage
from windowaudit.rules import AuditRules
from windowaudit.sources.generator import GeneratorConfig
from windowaudit.sources.topics import KafkaTopic, FolderTopic, Topic
from windowaudit.streaming.job import RunOptions

log = logging.getLogger(__name__)

# Maps aliases found in existing settings files to their canonical names.
_ALIASES = {
    "eventsKerPey": "producers",
    "eventsPerKeyPerGenerator": "events_per_key",
    "genPar": "generators",
    "numKeys": "num_keys",
    "timeSliceSize": "slice_ms",
    "generateInPlace": "in_place",
    "rocksdb": "state_dir",
    "bootstrap.servers": "servers",
    "auto.offset.reset": "starting_offsets",
}
_INTEGER_SETTINGS = (
    "producers",
    "generators",
    "events_per_key",
    "slice_ms",
    "num_keys",
    "parallelism",
)
# Maps legacy and current Kafka offset reset values to Spark's startingOffsets values.
_STARTING_OFFSETS = {
    "smallest": "earliest",
    "earliest": "earliest",
    "largest": "latest",
    "latest": "latest",
}
# Spark's connector manages these options: it reads raw bytes, uses its own consumer group and commits no offsets.
_SPARK_MANAGED_KAFKA_OPTIONS = {
    "enable.auto.commit",
    "group.id",
    "interceptor.classes",
    "key.deserializer",
    "key.serializer",
    "value.deserializer",
    "value.serializer",
}


class SettingsError(ValueError):
    """Raised when a required setting is missing or invalid. The message names the setting."""


@dataclass(frozen=True)
class Settings:
    """Parsed contents of a settings file. Missing settings are None.

    Attributes:
        producers: number of producers per key.
        events_per_key: number of events per key, slice and producer.
        slice_ms: length of a producer's time slice, also used as the audit's watermark delay.
        num_keys: number of keys, used when there is no roster.
        in_place: if set to any value, even an empty one, the audit reads from the event source instead of the topic.
        topic: Kafka topic name or, if ``servers`` is unset, the directory of a file-based topic.
        servers: Kafka bootstrap servers.
        starting_offsets: Kafka starting offsets for a new job; defaults to ``earliest``.
        state_dir: if set, enables on-disk state, checkpointed here: a path within the job directory, or a URI.
        parallelism: number of state partitions; Spark's default applies if unset or less than 1.
        generators: overrides ``producers`` for in-place event generation. The audit's expected count is still
            based on ``producers``.
        client: Kafka client properties: all other settings with a dotted name, such as ``security.protocol``.
    """

    producers: int | None = None
    events_per_key: int | None = None
    slice_ms: int | None = None
    num_keys: int | None = None
    in_place: str | None = None
    topic: str | None = None
    servers: str | None = None
    starting_offsets: str | None = None
    state_dir: str | None = None
    parallelism: int | None = None
    generators: int | None = None
    client: Mapping[str, str] = field(default_factory=dict, repr=False)

    def require(self, *names: str) -> None:
        """Raise a ``SettingsError`` listing any of the named settings that are missing or less than 1."""
        values = {name: getattr(self, name) for name in names}
        errors = [
            (
                f"{name} is absent"
                if value is None
                else f"{name} must be at least 1 but is {value}"
            )
            for name, value in values.items()
            if value is None or value < 1
        ]
        if errors:
            raise SettingsError("; ".join(errors))

    def audit_rules(self) -> AuditRules:
        self.require("producers", "events_per_key", "slice_ms")
        return AuditRules(
            delay_ms=self.slice_ms, expected=self.producers * self.events_per_key
        )

    def feed_shape(self, seed: int | str = 0) -> GeneratorConfig:
        """Build the generator config. Unlike the audit, the generator defaults ``events_per_key`` to 1."""
        self.require(
            "producers",
            "slice_ms",
            *([] if self.events_per_key is None else ["events_per_key"]),
        )
        return GeneratorConfig(
            self.producers, self.events_per_key or 1, self.slice_ms, seed=seed
        )

    def in_place_shape(self) -> GeneratorConfig:
        if self.generators is None:
            return self.feed_shape()
        self.require("generators")
        return replace(self.feed_shape(), producers=self.generators)

    def refuse_own_generators(self) -> None:
        """Reject an in-place ``generators`` override, which a job that reads recorded events cannot apply."""
        if self.in_place is not None and self.generators not in (None, self.producers):
            raise SettingsError(
                f"generators (genPar) is {self.generators}, but this job generates nothing"
            )

    def open_topic(self) -> Topic:
        if not self.topic:
            raise SettingsError("topic is absent")
        if not self.servers:
            return FolderTopic(self.topic)
        offsets = self.starting_offsets or "earliest"
        if offsets.lower() not in _STARTING_OFFSETS and not offsets.startswith("{"):
            raise SettingsError(
                f"starting_offsets must be {', '.join(_STARTING_OFFSETS)} or offsets in JSON but is {offsets!r}"
            )
        for name in sorted(self.client.keys() & _SPARK_MANAGED_KAFKA_OPTIONS):
            log.warning("%s is not passed on, because Spark's connector sets it", name)
        kafka_options = {
            f"kafka.{name}": value
            for name, value in self.client.items()
            if name not in _SPARK_MANAGED_KAFKA_OPTIONS
        }
        return KafkaTopic(
            self.servers,
            self.topic,
            {
                **kafka_options,
                "startingOffsets": _STARTING_OFFSETS.get(offsets.lower(), offsets),
            },
        )

    def run_options(self, job_dir: str, trigger_ms: int | None = None) -> RunOptions:
        parallelism = self.parallelism if (self.parallelism or 0) >= 1 else None
        return RunOptions(
            trigger_ms,
            self.state_dir is not None,
            parallelism,
            self._checkpoint_dir(job_dir),
        )

    def _checkpoint_dir(self, job_dir: str) -> str | None:
        if self.state_dir is None:
            return None
        if urlparse(self.state_dir).scheme:
            return f"{self.state_dir.rstrip('/')}/{urlparse(job_dir).path.strip('/')}"
        subpath = posixpath.normpath(f"/{self.state_dir.lstrip('/')}/checkpoint")
        return job_dir + subpath


def parse_settings(text: str) -> Settings:
    """Parse settings from text. Unknown names with a dot become Kafka client properties; others are ignored."""
    parser = configparser.ConfigParser(
        allow_no_value=True, interpolation=None, strict=False, comment_prefixes="#!"
    )
    parser.optionxform = lambda name: _ALIASES.get(name, name)
    parser.read_file(["[settings]", *map(str.strip, text.splitlines())])
    known_names = {setting.name for setting in fields(Settings)} - {"client"}
    raw_values = {name: value or "" for name, value in parser["settings"].items()}
    values = {name: value for name, value in raw_values.items() if name in known_names}
    values["client"] = {
        name.removeprefix("kafka."): value
        for name, value in raw_values.items()
        if "." in name
    }
    for name in values.keys() & _INTEGER_SETTINGS:
        try:
            values[name] = int(values[name])
        except ValueError:
            raise SettingsError(
                f"{name} must be a whole number but is {values[name]!r}"
            ) from None
    return Settings(**values)


def load_settings(spark: SparkSession, path: str) -> Settings:
    return parse_settings(storage.read_text(spark, path))


def save_settings(spark: SparkSession, path: str, settings: Settings) -> None:
    values = asdict(settings)
    values |= values.pop("client")
    serialized = {
        name: " ".join(str(value).splitlines())
        for name, value in values.items()
        if value is not None
    }
    storage.write_text(
        spark, path, "".join(f"{name}: {value}\n" for name, value in serialized.items())
    )
