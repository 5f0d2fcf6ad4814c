"""Tests for the consumer and archive job: offset continuity, restart recovery and options."""

from unittest.mock import MagicMock, Mock

import pytest

from keelstream.jobs.archive import archive_topics
from keelstream.operators.continuity import advance_offsets, faults
from keelstream.operators.records import RECORD_KEY
from keelstream.options import OptionError
from keelstream.schemas import ARCHIVED_RECORDS, SchemaError
from keelstream.sinks.offset_store import OffsetStore
from keelstream.sources.kafka import KafkaLog, broker_partitions
from keelstream.sources.log import DataLossError, RecordedLog, Subscription
from keelstream.streaming.consumer import (
    FAULT_SCHEMA,
    INCIDENT_SCHEMA,
    Consumer,
    ContinuityError,
    BatchStage,
    log_stage,
)
from keelstream.streaming.drills import Crash, run_with_crashes
from keelstream.streaming.runner import MarkerStream
from tests.support import (
    to_multiset,
    make_log_df,
    make_offsets_df,
    make_record,
    make_record_range,
    status,
    collect_tuples,
)


class ArchiveJobHarness:
    """Runs the archive job for consumer group 'g', keeping all state under one folder."""

    def __init__(self, folder):
        self.folder = folder
        self.store = OffsetStore(folder / "offsets")
        self.options = {
            "Kafka.Group.ID": "g",
            "TOPICS": "t,u",
            "Path": folder / "archive",
            "offsetspath": self.store.folder,
            "checkpointLocation": folder / "checkpoint",
            "availableNow": "TRUE",
        }

    def start_at(self, *offsets):
        self.store.put(
            make_offsets_df(self.folder.spark, [("g", *offset) for offset in offsets])
        )

    def run(self, rows, listener=log_stage, source=RecordedLog, **options):
        spark = self.folder.spark
        archive_topics(
            spark, source(make_log_df(spark, rows)), self.options | options, listener
        )

    def saved(self):
        return sorted(row[1:] for row in collect_tuples(self.store.get("g")))

    def holds(self, rows):
        archive_df = (self.folder / "archive").read(ARCHIVED_RECORDS)
        return to_multiset(archive_df) == to_multiset(
            [(row[0], row[4].decode()) for row in rows]
        )


@pytest.fixture
def job(folder):
    return ArchiveJobHarness(folder)


@pytest.mark.parametrize(
    ("saved", "ranges", "expected"),
    [
        ([], [("t", 0, 0, 9)], [("t", 0, 10, None)]),
        ([("t", 0, 10)], [("t", 0, 10, 12), ("t", 0, 18, 19)], [("t", 0, 20, None)]),
        ([("t", 0, 10)], [("t", 0, 12, 19)], [("t", 0, 20, "gap")]),
        ([("t", 0, 10)], [("t", 0, 7, 8)], [("t", 0, 10, "overlap")]),
        (
            [("t", 0, 10)],
            [("t", 1, 0, 4)],
            [("t", 0, 10, "missing"), ("t", 1, 5, None)],
        ),
        ([("u", 0, 10)], [("t", 0, 0, 4)], [("t", 0, 5, None), ("u", 0, 10, None)]),
        ([("t", 0, 10)], [], [("t", 0, 10, None)]),
    ],
    ids=[
        "first",
        "hole-inside",
        "gap",
        "overlap",
        "missing-and-new",
        "idle-topic",
        "empty",
    ],
)
def test_validates_batch_against_saved_offsets(spark, saved, ranges, expected):
    offsets_df = make_offsets_df(spark, [("g", *offset) for offset in saved])
    batch_df = make_log_df(
        spark,
        [
            row
            for offset_range in ranges
            for row in make_record_range(*offset_range, batch_no=0)
        ],
    )
    progress_df = advance_offsets(offsets_df, batch_df)
    offset_columns = ["topic", "partition", "next_offset"]
    assert to_multiset(progress_df.select(offset_columns)) == to_multiset(
        [row[:3] for row in expected]
    )
    expected_faults = [row for row in expected if row[3]]
    assert to_multiset(
        faults(progress_df).select(*offset_columns, "kind")
    ) == to_multiset(expected_faults)


def test_batch_with_gap_is_written_but_fails_job_without_committing_offsets(job):
    job.start_at(("t", 0, 2))
    valid_batch = make_record_range("t", 0, 0, 4, 0) + make_record_range(
        "u", 0, 7, 9, 0
    )
    batch_with_gap = make_record_range("t", 0, 5, 6, 1) + make_record_range(
        "u", 0, 12, 13, 1
    )
    log = (
        valid_batch
        + batch_with_gap
        + make_record_range("t", 0, 7, 8, 2)
        + make_record_range("other", 0, 0, 1, 0)
    )
    expected_message = "u/0: gap, expected offset 10 but got 12"
    for _ in range(2):
        with pytest.raises(ContinuityError, match=expected_message) as exc_info:
            job.run(log)
        assert exc_info.value.batch_no == 1
        assert job.saved() == [("t", 0, 5), ("u", 0, 10)]
        assert job.holds(valid_batch[2:] + batch_with_gap)


def test_restart_after_overlap_does_not_rewrite_batch(job):
    log = (
        make_record_range("t", 0, 0, 4, 0)
        + make_record_range("t", 0, 3, 7, 1)
        + make_record_range("t", 0, 8, 9, 2)
    )
    with pytest.raises(ContinuityError, match="overlap"):
        job.run(log)
    job.run(log)
    assert job.saved() == [("t", 0, 10)]
    assert job.holds(log)


def test_allow_idle_mode_accepts_idle_partition_but_fails_on_gap(job):
    log = (
        make_record_range("t", 0, 0, 1, 0)
        + make_record_range("t", 1, 0, 1, 0)
        + make_record_range("t", 0, 2, 3, 1)
    )
    with pytest.raises(ContinuityError, match="batch 2, faulty partitions: 1 "):
        job.run(log + make_record_range("t", 1, 3, 3, 2), continuity="allow-idle")
    assert job.saved() == [("t", 0, 4), ("t", 1, 2)]


def test_tolerant_mode_drops_redeliveries_and_records_incidents(job, folder):
    unique_records = make_record_range("t", 0, 0, 4, 0) + make_record_range(
        "t", 0, 8, 9, 3
    )
    redeliveries = (
        make_record_range("t", 0, 3, 4, 1) * 2
        + make_record_range("t", 0, 3, 4, 2)
        + make_record_range("t", 0, 4, 4, 3)
    )
    job.run(
        unique_records + redeliveries,
        continuity="tolerant",
        incidentsPath=folder / "incidents",
    )
    assert job.holds(unique_records)
    assert job.saved() == [("t", 0, 10)]
    assert to_multiset((folder / "incidents").read(INCIDENT_SCHEMA)) == to_multiset(
        [
            (1, "t", 0, "redelivery", None, 3, 2),
            (2, "t", 0, "redelivery", None, 3, 2),
            (3, "t", 0, "redelivery", None, 4, 1),
            (3, "t", 0, "gap", 5, 8, None),
        ]
    )


@pytest.mark.parametrize("loses_checkpoint", [False, True])
def test_archives_exactly_once_after_crash_at_any_stage(job, folder, loses_checkpoint):
    log = [
        row
        for batch_no in range(4)
        for row in make_record_range("t", 0, 3 * batch_no, 3 * batch_no + 2, batch_no)
    ]
    crashes = [
        Crash(
            stage,
            lambda batch_no, crash_batch_no=crash_batch_no: batch_no == crash_batch_no,
            loses_checkpoint,
        )
        for crash_batch_no, stage in enumerate(BatchStage)
    ]
    checkpoint_paths = []

    def run_job(checkpoint, listener):
        checkpoint_paths.append(checkpoint.path)
        job.run(log, listener, checkpointLocation=checkpoint)

    run_with_crashes(run_job, crashes, folder / "checkpoints")
    assert (len(checkpoint_paths), len(set(checkpoint_paths))) == (
        5,
        5 if loses_checkpoint else 1,
    )
    assert job.holds(log)
    assert job.saved() == [("t", 0, 12)]


def test_batch_handler_error_propagates_without_committing_offsets(spark, job):
    def process_batch(batch):
        if batch.number == 1:
            raise TimeoutError("the sink is down")

    source = RecordedLog(
        make_log_df(
            spark,
            make_record_range("t", 0, 0, 1, 0) + make_record_range("t", 0, 2, 3, 1),
        )
    )
    with pytest.raises(TimeoutError, match="the sink is down"):
        Consumer.from_options(spark, job.options, "1 second").run(source, process_batch)
    assert job.saved() == [("t", 0, 2)]
    assert not spark.streams.active


def test_max_offsets_per_trigger_splits_backlog_into_micro_batches(spark, job):
    batch_sizes = []
    log = make_record_range("t", 0, 0, 29, 0) + make_record_range("t", 1, 50, 59, 0)
    options = {
        "maxOffsetsPerTrigger": 16,
        "availableNow": False,
        "triggerInterval": "0.1 seconds",
    }
    consumer = Consumer.from_options(spark, job.options | options, "60 seconds")
    consumer.run(
        RecordedLog(make_log_df(spark, log)),
        lambda batch: batch_sizes.append(batch.rows.count()),
    )
    assert batch_sizes == [16, 16, 8]
    assert job.saved() == [("t", 0, 30), ("t", 1, 60)]


def test_sub_batches_respect_rate_limit_and_allow_sparse_offsets_at_boundaries(
    spark, job
):
    sub_batches = []
    log = [
        make_record("t", 0, offset, 0) for offset in range(0, 900, 3)
    ] + make_record_range("t", 0, 898, 900, 1)
    consumer = Consumer.from_options(
        spark, job.options | {"maxOffsetsPerTrigger": 20}, "1 second"
    )
    source = RecordedLog(make_log_df(spark, log * 2))
    consumer.run(
        source,
        lambda batch: sub_batches.append(
            collect_tuples(batch.rows.select(*RECORD_KEY))
        ),
    )
    assert list(map(len, sub_batches)) == [20] * 15 + [3]
    assert to_multiset(sum(sub_batches, [])) == to_multiset([row[:3] for row in log])
    assert job.saved() == [("t", 0, 901)]


@pytest.mark.parametrize(("restart", "fault"), [(7, "gap"), (3, "overlap")])
def test_rate_limited_consumer_fails_on_gap_or_overlap(job, restart, fault):
    written_records = make_record_range("t", 0, 0, 4, 0) + make_record_range(
        "t", 0, restart, 9, 1
    )
    with pytest.raises(ContinuityError, match=fault):
        job.run(
            written_records + make_record_range("t", 0, 10, 11, 2),
            maxOffsetsPerTrigger=2,
        )
    assert job.holds(written_records)
    assert job.saved() == [("t", 0, 5)]


def test_crash_between_sub_batches_writes_no_duplicates(job):
    drafted_batch_names = []

    def crash_on_second_sub_batch(stage, batch):
        if stage is BatchStage.DRAFTED:
            drafted_batch_names.append(batch.name)
            if len(drafted_batch_names) == 2:
                raise TimeoutError

    log = make_record_range("t", 0, 0, 4, 0)
    with pytest.raises(TimeoutError):
        job.run(log, crash_on_second_sub_batch, maxOffsetsPerTrigger=2)
    assert job.holds(log[:2])
    job.run(log, maxOffsetsPerTrigger=2)
    assert job.holds(log)


def test_archives_new_records_at_reused_offsets_after_reset(job, folder):
    old_records = make_record_range("t", 0, 0, 2, 0)
    new_records = [make_record("t", 0, n, 0, b"recreated") for n in range(3)]
    for run_no, log in enumerate([old_records, new_records, new_records]):
        job.run(log, checkpointLocation=folder / f"checkpoint-{run_no}")
        job.store.reset(job.store.read())
    assert job.holds(old_records + new_records)


def test_continuity_error_exposes_all_faulty_partitions(job):
    job.start_at(*(("t", partition, 0) for partition in range(61)))
    with pytest.raises(ContinuityError, match="faulty partitions: 60") as exc_info:
        job.run([make_record("t", partition, partition, 0) for partition in range(31)])
    gaps = [(0, "t", partition, "gap", 0, partition) for partition in range(1, 31)]
    missing = [(0, "t", partition, "missing", 0, None) for partition in range(31, 61)]
    assert (
        sorted(collect_tuples(exc_info.value.faults.read(FAULT_SCHEMA)))
        == gaps + missing
    )


@pytest.mark.parametrize(
    ("cold_start", "first_taken"), [("latest", 2), ("earliest", 0)]
)
def test_group_without_saved_offsets_uses_cold_start_option(
    job, cold_start, first_taken
):
    log = make_record_range("t", 0, 0, 1, 0) + make_record_range("t", 0, 2, 3, 1)
    job.run(
        log,
        source=lambda rows: RecordedLog(rows, first_live_batch=1),
        coldStart=cold_start,
    )
    assert job.holds(log[first_taken:])
    assert job.saved() == [("t", 0, 4)]


def test_cold_start_offsets_survive_checkpoint_loss(job, folder):
    def crash(stage, batch):
        raise TimeoutError

    backlog = make_record_range("t", 0, 0, 1, 0) + make_record_range("t", 1, 0, 1, 0)
    new_records = make_record_range("t", 0, 2, 3, 1)
    with pytest.raises(TimeoutError):
        job.run(
            backlog + new_records,
            crash,
            lambda rows: RecordedLog(rows, 1),
            continuity="allow-idle",
        )
    assert job.saved() == [("t", 0, 2), ("t", 1, 2)]

    options = {
        "continuity": "allow-idle",
        "checkpointLocation": folder / "new-checkpoint",
    }
    job.run(backlog + new_records, source=lambda rows: RecordedLog(rows, 2), **options)
    assert job.holds(new_records)


def test_assigns_sequential_batch_numbers_when_source_has_none(job):
    class FakeKafkaLog(RecordedLog):
        live = True

        def open(self, *args):
            stream = super().open(*args)
            return MarkerStream(
                stream.markers, lambda n: stream.rows_of(n).drop("batch_no")
            )

    batch_numbers = set()
    log = make_record_range("t", 0, 0, 1, 7) + make_record_range("t", 0, 2, 3, 9)
    job.run(log, lambda _, batch: batch_numbers.add(batch.number), FakeKafkaLog)
    assert batch_numbers == {0, 1}
    assert job.holds(log)


def test_data_loss_fails_job_before_writing(job):
    job.start_at(("t", 0, 2))
    with pytest.raises(DataLossError, match="t/0 is aged_out"):
        job.run(
            make_record_range("t", 0, 5, 6, 0),
            source=lambda rows: RecordedLog(rows, None, True),
        )
    assert job.holds([])


@pytest.mark.parametrize(
    ("option", "value"),
    [
        ("Kafka.Group.ID", None),
        ("Path", " "),
        ("TOPICS", ""),
        ("maxOffsetsPerTrigger", 0),
        ("continuity", "lax"),
    ],
)
def test_invalid_option_fails_job_at_startup(job, tmp_path, option, value):
    with pytest.raises(OptionError, match=f"(?i){option}"):
        job.run([], **{option: value})
    assert not list(tmp_path.iterdir())


def test_defaults_to_processing_time_trigger(spark):
    consumer = Consumer.from_options(
        spark, {"kafka.group.id": "a/b", "topics": "t"}, "60 seconds"
    )
    assert consumer.trigger_interval == "60 seconds"
    assert consumer.checkpoint.name == "group-a%2Fb"


def test_rejects_log_with_missing_or_mistyped_columns(spark):
    invalid_df = make_log_df(spark, []).drop("key").withColumnRenamed("offset", "key")
    with pytest.raises(
        SchemaError, match="offset must be bigint but is missing; key must be bin"
    ):
        RecordedLog(invalid_df)


def test_kafka_starting_offsets_default_to_latest_and_cover_all_partitions_on_resume(
    spark,
):
    partitions = [("t", 0, 9), ("t", 2, 9), ("t", 10, 9), ("u", 0, 9)]
    options = {"KAFKA.bootstrap.servers": "broker.invalid:9092", "kafka.group.id": "g"}
    kafka_log = KafkaLog(options, lambda *_: partitions)
    subscription = Subscription(("t", "u"), max_offsets_per_trigger=20)

    assert kafka_log.reader_options(subscription, make_offsets_df(spark, [])) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "t,u",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "20",
        "startingOffsets": "latest",
    }
    all_topics_options = kafka_log.reader_options(
        Subscription(None, None, "earliest"), make_offsets_df(spark, [])
    )
    assert (
        all_topics_options["subscribePattern"],
        all_topics_options["startingOffsets"],
    ) == (".*", "earliest")

    saved_offsets_df = make_offsets_df(spark, [("g", "t", 10, 7), ("g", "t", 2, 5)])
    resume_options = kafka_log.reader_options(subscription, saved_offsets_df)
    assert (
        resume_options["startingOffsets"] == '{"t":{"0":-2,"2":5,"10":7},"u":{"0":-2}}'
    )


@pytest.mark.parametrize(
    ("topics", "expected"),
    [(("t", "unknown"), ["t"]), (None, ["t", "other"])],
)
def test_broker_partitions_queries_only_subscribed_topics(topics, expected):
    spark = MagicMock()
    kafka = spark._jvm.org.apache.kafka
    kafka.common.TopicPartition = lambda topic_name, partition_id: Mock(
        topic=lambda: topic_name, partition=lambda: partition_id
    )
    client = kafka.clients.consumer.KafkaConsumer.return_value
    partitions = [Mock(partition=lambda: 3)]
    client.listTopics.return_value = dict.fromkeys(
        ["t", "other", "__internal"], partitions
    )
    client.endOffsets = lambda topic_partitions: dict.fromkeys(topic_partitions, 9)

    actual = broker_partitions(spark, {}, Subscription(topics))
    assert actual == [(topic, 3, 9) for topic in expected]
    client.close.assert_called_once()
