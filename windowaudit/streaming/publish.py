"""Publish events to a topic for the audit to consume."""

from pyspark.sql import DataFrame

from windowaudit.functions.wire import is_complete
from windowaudit.sources.generator import GeneratorConfig, Pace, generate_event_stream
from windowaudit.sources.topics import Topic
from windowaudit.streaming.job import DEFAULT_OPTIONS, RunOptions, StreamJob
from windowaudit.streaming.meter import observe_throughput


def start_publisher(
    events: DataFrame, topic: Topic, job_dir: str, options: RunOptions = DEFAULT_OPTIONS
) -> StreamJob:
    """Publish a stream of recorded events. Rows missing a key or timestamp go to ``quarantine`` instead."""
    job = StreamJob(events.sparkSession, job_dir, options)
    return job.publish(observe_throughput(events), topic).append(
        "quarantine", events.filter(~is_complete())
    )


def start_generator(
    keys: DataFrame,
    config: GeneratorConfig,
    schedule: Pace,
    topic: Topic,
    job_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Publish generated events in consecutive time slices until the schedule ends or the job is stopped."""
    events = observe_throughput(generate_event_stream(keys, config, schedule, job_dir))
    return StreamJob(keys.sparkSession, job_dir, options.for_pace(schedule)).publish(
        events, topic
    )
