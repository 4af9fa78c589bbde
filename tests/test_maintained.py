"""A lake kept current file by file equals a full build after every batch, and leaves the rest untouched."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from faultline.operators import conform, fact
from faultline.plans import maintained, parts

LOG = "[{time}]\t{level}\tsensor[{sensor}]:\t(temperature\t1.5, vibration\t2.5)"


def _log(day: int, *sensors: int) -> list[str]:
    return [LOG.format(time=f"2022-03-0{day} 08:00:0{i}", level="ERROR", sensor=s) for i, s in enumerate(sensors)]


# Made-up files in landing order. Later maps and registers change what earlier lines lead to.
LANDED = [
    ("log", "a.txt", [*_log(1, 1, 1, 2, 3, 4), "broken", _log(1, 1)[0]]),
    ("map", "a.csv", "sensor_id,equipment_id\n1,10\n5,50\n"),
    ("equipment", "a.json", '[{"equipment_id": 10, "name": "A", "group_name": "G"}]'),
    ("log", "b.txt", _log(2, 1, 5, 6)),
    ("map", "b.csv", "sensor_id,equipment_id\n1,10\n2,20\n"),
    ("equipment", "b.json", '[{"equipment_id": 10, "name": "B"}, {"equipment_id": 20, "name": "", "group_name": "G"}]'),
    ("equipment", "cut.json", '[{"equipment_id": 50, '),
    ("log", "c.txt", _log(1, 2, 1)),
]


@pytest.fixture(scope="module")
def landed(spark):
    """The three landed tables after the first n files."""

    def tables(n: int | None = None):
        at = [dt.datetime(2022, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=i) for i in range(len(LANDED))]
        files = [(kind, name, body, t) for (kind, name, body), t in zip(LANDED[:n], at)]
        log = [(name, i, line, t) for kind, name, body, t in files if kind == "log" for i, line in enumerate(body, 1)]
        whole = {k: [(name, body, t) for kind, name, body, t in files if kind == k] for k in ("map", "equipment")}
        schema = "file_name STRING, content STRING, landed_at TIMESTAMP"
        return (
            spark.createDataFrame(log, "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP"),
            spark.createDataFrame(whole["map"], schema), spark.createDataFrame(whole["equipment"], schema),
        )

    return tables


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def full_build(log, maps, registers) -> Counter:
    return rows(fact.build_fact(conform.raw_log(log), conform.raw_sensor_map(maps), conform.raw_equipment(registers)))


def _folders(spark, root, table) -> set:
    return {part for part in parts.current(spark, root) if part.table == table}


def test_every_batch_equals_a_full_build_and_leaves_other_folders(spark, landed, workdir, monkeypatch):
    kept = []
    for n in range(1, len(LANDED) + 1):
        before = _folders(spark, workdir, maintained.FACT)
        if n == 5:  # a run that stops before the switch changes nothing
            with monkeypatch.context() as patch, pytest.raises(RuntimeError):
                patch.setattr(maintained.parts, "switch", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
                maintained.refresh_fact(*landed(n), workdir, max_files=1)
            assert _folders(spark, workdir, maintained.FACT) == before
        assert maintained.refresh_fact(*landed(n), workdir, max_files=1)
        assert rows(maintained.read_fact(spark, workdir)) == full_build(*landed(n))
        kept.append((len(before), len(before - _folders(spark, workdir, maintained.FACT))))
    assert not maintained.refresh_fact(*landed(), workdir)
    # Maps and registers replace some folders and never all; logs and the cut register replace none.
    assert [replaced for _, replaced in kept if replaced] and all(replaced < max(had, 1) for had, replaced in kept)
    assert [replaced for (_, replaced), (kind, name, _) in zip(kept, LANDED) if kind == "log" or name == "cut.json"] == [0] * 4


def test_a_withdrawn_log_leaves_no_row_and_can_land_again(spark, landed, workdir):
    log, maps, registers = landed()
    maintained.refresh_fact(log, maps, registers, workdir)
    before = parts.current(spark, workdir)
    assert maintained.withdraw_log_file(spark, workdir, "a.txt")
    left = log.where("file_name != 'a.txt'")
    assert rows(maintained.read_fact(spark, workdir)) == full_build(left, maps, registers)
    assert rows(maintained.read_log(spark, workdir).drop("ts_load")) == rows(conform.raw_log(left).drop("ts_load"))
    # The second day has no line of the file, so its folder stays.
    second = {part for part in before if part.partition == "year=2022/month=3/day=2"}
    assert second and second <= parts.current(spark, workdir)
    assert not maintained.withdraw_log_file(spark, workdir, "a.txt")
    assert not maintained.withdraw_log_file(spark, workdir, "unknown")
    assert maintained.refresh_fact(log, maps, registers, workdir)
    assert rows(maintained.read_fact(spark, workdir)) == full_build(log, maps, registers)


def test_small_files_are_merged_by_date_and_size(spark, workdir, monkeypatch):
    # Five made-up logs with a few lines on each of three days, many on a fourth, and some without a time.
    line = F.format_string(
        "[2022-03-%02d 08:00:00]\tERROR\tsensor[%d]:\t(temperature\t%d.5, vibration\t1.5)",
        F.when(F.col("id") % 41 < 3, F.col("id") % 41 + 1).when(F.col("id") % 41 == 3, 31 + F.col("id")).otherwise(4),
        F.pmod(F.xxhash64("id"), F.lit(5000)), F.pmod(F.hash("id"), F.lit(9000)),
    )
    log = spark.range(10_000).select(
        F.concat(F.lit("log-"), F.col("id") % 5).alias("file_name"), F.col("id").alias("line_no"), line.alias("line"),
        F.timestamp_seconds(1_650_000_000 + F.col("id") % 5).alias("landed_at"),
    )
    while maintained.ingest_new_log_files(log, workdir, max_files=1):
        pass
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(maintained.parts, "switch", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        maintained.compact_raw_log(spark, workdir)
    sizes = parts.data_files(spark, workdir, _folders(spark, workdir, "raw_log")).groupBy("partition").agg(F.sum("bytes"))
    sizes = dict(tuple(r) for r in sizes.collect())
    limit = max(sizes.values()) // 2
    report = maintained.compact_raw_log(spark, workdir, file_bytes=limit).collect()
    assert sum(r["lines"] for r in report) == 10_000 and len(report) == len(sizes) == 5
    for r in report:
        keys = [(k, "__HIVE_DEFAULT_PARTITION__" if r[k] is None else r[k]) for k in ("year", "month", "day")]
        small = sizes["/".join(f"{k}={v}" for k, v in keys)] <= limit
        assert r["files_before"] == 5 and (r["files_after"] == 1 if small else 1 < r["files_after"] < 5)
    assert rows(maintained.read_log(spark, workdir).drop("ts_load")) == rows(conform.raw_log(log).drop("ts_load"))
    files = parts.current(spark, workdir)
    maintained.compact_raw_log(spark, workdir, file_bytes=limit).collect()
    assert parts.current(spark, workdir) == files
    assert len(parts.unlisted_folders(spark, workdir, "raw_log")) > 20


def test_files_appended_apart_have_data_files_of_their_own(spark, workdir):
    landed = dt.datetime(2023, 1, 1)
    line = "[2022-03-0{} 08:00:00]\tERROR\tsensor[1]:\t(temperature\t1.5, vibration\t1.5)"  # made up
    rows = [(f"log{i}", n, line.format(n), landed) for i in range(3) for n in (1, 2)] + [("log0", 3, "junk", landed)]
    log = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP")
    assert maintained.ingest_new_log_files(log, workdir, apart=True)
    assert not maintained.ingest_new_log_files(log, workdir, apart=True)
    found = maintained.compact_raw_log(spark, workdir).select("day", "lines", "files_before", "files_after").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 3, 3, 1), (2, 3, 3, 1), (None, 1, 1, 1)]
    assert maintained.read_log(spark, workdir).count() == len(rows)
