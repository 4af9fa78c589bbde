"""Hand-made inputs with known answers, covering the rules that are easy to break.

All log lines, CSV rows and registers below are made up for these tests; they mimic the dirty
shapes real landed files have (slash dates, bad readings, greedy brackets, unknown ids).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultline.operators import conform, fact, questions, sensors
from faultline.plans import lake
from faultline.schemas import EQUIPMENT_FILES, FACT_PARTITIONS, FAILURE_FACT, SENSOR_MAP_FILES

T = "\t"
LANDED = dt.datetime(2022, 3, 6, tzinfo=dt.timezone.utc)

# Made-up log lines: (line, expected timestamp, level, sensor, temperature, vibration).
LINES = [
    (f"[2022-03-01 08:00:00]{T}ERROR{T}sensor[10]:{T}(temperature{T}71.5, vibration{T}-3.25)",
     dt.datetime(2022, 3, 1, 8), "ERROR", 10, 71.5, -3.25),
    (f"[2022-03-01 08:00:00]{T}ERROR{T}sensor[10]:{T}(temperature{T}71.5, vibration{T}-3.25)",
     dt.datetime(2022, 3, 1, 8), "ERROR", 10, 71.5, -3.25),
    (f"[2022/03/4]{T}ERROR{T}sensor[11]:{T}(temperature{T}-8, vibration{T}.5)",
     dt.datetime(2022, 3, 4), "ERROR", 11, -8.0, 0.5),
    (f"[2022/03/14]{T}WARNING{T}sensor[11]:{T}(temperature{T}1, vibration{T}2)",
     dt.datetime(2022, 3, 14), "WARNING", 11, 1.0, 2.0),
    (f"[2022-03-04 5:06:07]{T}ERROR{T}sensor[12]:{T}(temperature{T}err, vibration{T}2)",
     dt.datetime(2022, 3, 4, 5, 6, 7), "ERROR", 12, None, 2.0),
    (f"[2022/03/04 05:06:07]{T}ERROR{T}sensor[20]:{T}(temperature{T}1, vibration{T}2)",
     None, "ERROR", 20, 1.0, 2.0),
    (f"[2022/3/04]{T}ERROR{T}sensor[77]:{T}(temperature{T}1, vibration{T}2)",
     None, "ERROR", 77, 1.0, 2.0),
    (f"[2022-02-30 00:00:00]{T}ERROR{T}sensor[40]:{T}(temperature{T}1.2.3, vibration{T}2)",
     None, "ERROR", 40, None, 2.0),
    (f"[2022-03-05 09:00:00]{T}ERROR{T}sensor[50]:{T}(temperature{T}1e3, vibration{T}+5)",
     dt.datetime(2022, 3, 5, 9), "ERROR", 50, 1.0, None),
    (f"[2022-03-05 10:00:00]{T}ERROR{T}sensor[90]:{T}(temperature{T}1, vibration{T}2)",
     dt.datetime(2022, 3, 5, 10), "ERROR", 90, 1.0, 2.0),
    (f"[2022-03-05 11:00:00]{T}ERROR{T}sensor[77]:{T}(temperature{T}1, vibration{T}2)",
     dt.datetime(2022, 3, 5, 11), "ERROR", 77, 1.0, 2.0),
    (f"[2022-03-05 12:00:00]{T}ERROR{T}sensor[20]{T}(temperature{T}1, vibration{T}2)",
     None, "ERROR", 20, 1.0, 2.0),
    ("not a log line", None, "", None, None, None),
]

# Made-up registers: equipment 3 never fails, PUMP_A exists in two groups, one name is digits.
REGISTER = """[
  {"equipment_id": 1, "name": "PUMP_A", "group_name": "G1"},
  {"equipment_id": 2, "name": "PUMP_B", "group_name": "G1"},
  {"equipment_id": 3, "name": "IDLE", "group_name": "G1"},
  {"equipment_id": "4", "name": "PUMP_A", "group_name": "G2", "manufacturer": "Sjøvik"},
  {"equipment_id": 5, "name": "00001234", "group_name": "G3"}
]"""
# Made-up sensor map: equipment 9 is not registered, sensor 77 is not mapped.
SENSOR_MAP = "equipment_id,sensor_id\n1,10\n1,11\n1,12\n2,20\n3,30\n4,40\n5,50\n9,90\n"

UTC = dt.timezone.utc


def utc(value):
    return None if value is None else value.replace(tzinfo=UTC)


@pytest.fixture()
def landed(spark):
    def make(lines=None, sensor_map=SENSOR_MAP, register=REGISTER):
        lines = [row[0] for row in LINES] if lines is None else lines
        log = spark.createDataFrame(
            [("landing/2022/03/06/equipment_failure_sensors_a.txt.gz", i + 1, line, LANDED)
             for i, line in enumerate(lines)],
            "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP",
        )
        maps = spark.createDataFrame([("landing/2022/03/06/equipment_sensors_a.csv", sensor_map, LANDED)],
                                     "file_name STRING, content STRING, landed_at TIMESTAMP")
        registers = spark.createDataFrame([("landing/2022/03/06/equipment_a.json", register, LANDED)],
                                          "file_name STRING, content STRING, landed_at TIMESTAMP")
        return conform.raw_log(log), conform.raw_sensor_map(maps), conform.raw_equipment(registers), log
    return make


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_each_line_parses_as_expected(spark, landed):
    log, _, _, _ = landed()
    got = [tuple(r) for r in log.select("timestamp", "level", "sensor_id", "temperature", "vibration").collect()]
    want = [(utc(ts), level, sensor, t, v) for _, ts, level, sensor, t, v in LINES]
    assert [(g[0] and g[0].astimezone(UTC), *g[1:]) for g in got] == want


def test_parsing_does_not_depend_on_session_time_zone(spark, landed):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        log, _, _, _ = landed()
        micros = [r[0] for r in log.select(F.unix_micros("timestamp")).collect()]
        days = [tuple(r) for r in log.select("year", "month", "day").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros[0] == int(dt.datetime(2022, 3, 1, 8, tzinfo=UTC).timestamp() * 1_000_000)
    assert days[0] == (2022, 3, 1)
    assert days[5] == (None, None, None)


def test_parsing_under_ansi_off_gives_the_same_rows(spark, landed):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = as_set(landed()[0].drop("ts_load"))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert off == as_set(landed()[0].drop("ts_load"))


def test_the_four_questions(spark, landed):
    log, smap, equipment, _ = landed()
    counts = fact.fact_counts(log, smap, equipment)
    assert questions.total_failures(counts).collect()[0][0] == 13
    assert [tuple(r) for r in questions.top_equipment(counts).collect()] == [("PUMP_A", 6)]
    averages = [tuple(r) for r in questions.average_failures_by_group(counts).collect()]
    assert averages == [("G2", 1.0), ("G3", 1.0), ("G1", 3.5), (None, 4.0)]
    assert as_set(questions.sensor_ranking(counts)) == sorted([
        ("G1", "PUMP_A", 10, 2, 1), ("G1", "PUMP_A", 11, 2, 1), ("G1", "PUMP_A", 12, 1, 3),
        ("G1", "PUMP_B", 20, 2, 1), ("G2", "PUMP_A", 40, 1, 1), ("G3", "00001234", 50, 1, 1),
        (None, None, 77, 2, 1), (None, None, 90, 1, 2), (None, None, None, 1, 2),
    ], key=repr)


def test_counts_before_join_equal_counts_of_the_row_level_fact(spark, landed):
    log, smap, equipment, _ = landed(sensor_map=SENSOR_MAP + "2,10\n")
    pre = fact.fact_counts(log, smap, equipment)
    rows = fact.counts_of_fact(fact.build_fact(log, smap, equipment, hot=[10, 11]))
    assert as_set(pre) == as_set(rows)
    assert questions.total_failures(pre).collect()[0][0] == 15


def test_hot_sensor_split_gives_the_same_fact(spark, landed):
    log, smap, equipment, _ = landed(sensor_map=SENSOR_MAP + "2,10\n")
    plain = fact.build_fact(log, smap, equipment)
    split = fact.build_fact(log, smap, equipment, hot=[10, 20, 77])
    assert as_set(plain) == as_set(split)


def test_attached_maps_equal_a_plain_join_with_hot_sensors(spark, landed):
    log, smap, _, _ = landed(sensor_map=SENSOR_MAP + "2,10\n")
    plain = log.join(smap.where("sensor_id is not null").select("sensor_id", "equipment_id"), "sensor_id", "left")
    dealt = fact.attach_sensor_map(log, smap, hot=[10, 20, 77])
    assert as_set(dealt) == as_set(plain.select(*dealt.columns))


def test_blank_lines_count_and_null_equipment_can_win(spark, landed):
    lines = [row[0] for row in LINES] + ["", "   ", "\r"]
    log, smap, equipment, _ = landed(lines=lines)
    counts = fact.fact_counts(log, smap, equipment)
    assert questions.total_failures(counts).collect()[0][0] == 16
    assert [tuple(r) for r in questions.top_equipment(counts).collect()] == [(None, 7)]


def test_csv_column_order_does_not_matter(spark, landed):
    swapped = "\ufeffsensor_id , \"equipment_id\"\r\n" + "\r\n".join(
        ",".join(reversed(line.split(","))) for line in SENSOR_MAP.strip().split("\n")[1:]
    ) + "\r\n\r\n"
    _, smap, _, _ = landed(sensor_map=swapped)
    _, plain, _, _ = landed()
    assert as_set(smap.drop("ts_load")) == as_set(plain.drop("ts_load"))


def test_dirty_csv_values(spark, landed):
    dirty = 'equipment_id,sensor_id,installed_on\n"7", 0012 ,2020-01-01\nn/a,3\n3.0,4\n,5\n12O7,6\nequipment_id,sensor_id\n8,99999999999\n'
    _, smap, _, _ = landed(sensor_map=dirty)
    assert [tuple(r) for r in smap.select("equipment_id", "sensor_id").collect()] == [
        (7, 12), (None, 3), (None, 4), (None, 5), (None, 6), (None, None), (8, None)
    ]


def test_truncated_register_is_rejected_and_types_are_kept(spark, landed):
    _, _, equipment, _ = landed(register=REGISTER[:-20])
    assert equipment.count() == 0
    _, _, equipment, _ = landed(register='[{"equipment_id": " 12 ", "name": 1234, "group_name": null}, {"name": "x "}]')
    assert [tuple(r) for r in equipment.select("equipment_id", "name", "group_name").collect()] == [
        (12, "1234", None), (None, "x ", None)
    ]


def test_empty_log(spark, landed):
    log, smap, equipment, _ = landed(lines=[])
    counts = fact.fact_counts(log, smap, equipment)
    assert questions.total_failures(counts).collect()[0][0] == 0
    assert questions.top_equipment(counts).count() == 0
    assert questions.average_failures_by_group(counts).count() == 0
    assert questions.sensor_ranking(counts).count() == 0
    rollup = questions.failures_rollup(counts).collect()
    assert [tuple(r) for r in rollup] == [(2, None, None, 0)]


def test_episodes_split_only_after_more_than_thirty_minutes(spark):
    rows = [(7, dt.datetime(2022, 1, 1, 0, 0, tzinfo=UTC)), (7, dt.datetime(2022, 1, 1, 0, 30, tzinfo=UTC)),
            (7, dt.datetime(2022, 1, 1, 1, 0, 1, tzinfo=UTC)), (7, dt.datetime(2022, 1, 1, 1, 0, 1, tzinfo=UTC)),
            (8, dt.datetime(2022, 1, 1, 0, 59, tzinfo=UTC)), (8, dt.datetime(2022, 1, 1, 1, 1, tzinfo=UTC))]
    log = spark.createDataFrame(rows, "sensor_id INT, timestamp TIMESTAMP")
    got = as_set(sensors.failure_episodes(log).select("sensor_id", F.unix_seconds("episode_start"), "lines"))
    base = int(dt.datetime(2022, 1, 1, tzinfo=UTC).timestamp())
    assert got == sorted([(7, base, 2), (7, base + 3601, 2), (8, base + 3540, 2)], key=repr)
    gaps = sensors.mean_gap_between_failures_by_sensor(log).orderBy("sensor_id").collect()
    assert gaps[0]["max_gap_seconds"] == 1801.0 and gaps[0]["timed_lines"] == 4
    assert gaps[1]["max_gap_seconds"] == 120.0


def test_late_lines_use_files_landed_strictly_earlier(spark):
    from faultline.operators import quality

    def line(day, hour):
        return f"[2022-01-{day:02d} {hour:02d}:00:00]{T}ERROR{T}sensor[1]:{T}(temperature{T}1, vibration{T}2)"

    def at(d, h):
        return dt.datetime(2022, 2, d, h, tzinfo=UTC)

    # Made-up files: a and d land at the same instant; b lands later that day; c the next day.
    rows = [("a", 1, line(10, 0), at(1, 10)), ("d", 1, line(2, 0), at(1, 10)),
            ("b", 1, line(5, 0), at(1, 12)), ("b", 2, line(11, 0), at(1, 12)),
            ("c", 1, line(8, 0), at(2, 9)), ("c", 2, "junk", at(2, 9))]
    landed_log = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING, landed_at TIMESTAMP")
    got = {r["file_name"]: (r["high_water"], r["late_lines"], r["max_delay_seconds"])
           for r in quality.late_log_lines(landed_log).collect()}
    def hw(d):
        return dt.datetime(2022, 1, d, tzinfo=UTC)

    assert got["a"] == (None, 0, None) and got["d"] == (None, 0, None)
    assert (got["b"][0].astimezone(UTC), got["b"][1], got["b"][2]) == (hw(10), 1, 5 * 86400.0)
    assert (got["c"][0].astimezone(UTC), got["c"][1], got["c"][2]) == (hw(11), 1, 3 * 86400.0)


def test_full_refresh_writes_the_four_answers_and_reruns_cleanly(spark, landed, workdir):
    from faultline.plans import refresh

    _, _, _, landed_log = landed()
    maps = spark.createDataFrame([("m.csv", SENSOR_MAP, LANDED)], "file_name STRING, content STRING, landed_at TIMESTAMP")
    registers = spark.createDataFrame([("e.json", REGISTER, LANDED)], "file_name STRING, content STRING, landed_at TIMESTAMP")
    root = f"{workdir}/lake"
    for _ in range(2):  # a second run must give the same tables and answers
        published = refresh.full_refresh(spark, landed_log, maps, registers, root)
        assert published.count() == 13
        layout = refresh.LakeLayout(root)
        assert spark.read.parquet(layout.answer("total_failures")).collect()[0][0] == 13
        assert [tuple(r) for r in spark.read.parquet(layout.answer("top_equipment")).collect()] == [("PUMP_A", 6)]
        averages = spark.read.parquet(layout.answer("average_failures_by_group"))
        assert sorted((tuple(r) for r in averages.collect()), key=repr) == sorted(
            [("G2", 1.0), ("G3", 1.0), ("G1", 3.5), (None, 4.0)], key=repr)
        assert spark.read.parquet(layout.answer("sensor_ranking")).count() == 9
        assert spark.sql("SELECT count(*) FROM equipment_failures").collect()[0][0] == 13


def test_register_validation(spark):
    from faultline.sources.equipment_json import is_register

    # Made-up register contents, valid and broken.
    cases = [
        ('[{"equipment_id": 1}]', True),
        ('  [ ]  ', True),
        ('[{"equipment_id": 1}] trailing', False),
        ('{"equipment_id": 1}', False),
        ('[1, {"equipment_id": 2}]', False),
        ('[{"equipment_id": 1}, null]', False),
        ('[{"equipment_id": 1', False),
        ('', False),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "content STRING")
    got = [r[0] for r in df.select(is_register(F.col("content"))).collect()]
    assert got == [ok for _, ok in cases]


@pytest.mark.parametrize("partition_by", [FACT_PARTITIONS, ["equipment_group_name"], []])
def test_published_text_stays_exact(spark, workdir, partition_by):
    # Made-up names that folder names could alter.
    names = ["", None, "00012345", "pump ", "~", "~~a", "a/b=c", "__HIVE_DEFAULT_PARTITION__"]
    rows = [(i, name, group, None, "ERROR") for i, name in enumerate(names) for group in ("", None, "G ")]
    made = spark.createDataFrame(rows, FAILURE_FACT)
    lake.publish(made, workdir, partition_by)
    assert as_set(lake.read_published(spark, workdir)) == as_set(made)
    lake.publish(made.limit(0), workdir, partition_by)
    assert lake.read_published(spark, workdir).count() == 0
    assert as_set(lake.read_published(spark, workdir, version=0)) == as_set(made)


def test_quotes_are_removed_once(spark):
    content = 'equipment_id,sensor_id\n""12"",5\n "13" ,"6"\n'
    files = spark.createDataFrame([("f", content, None)], SENSOR_MAP_FILES)
    got = conform.raw_sensor_map(files).select("equipment_id", "sensor_id")
    assert as_set(got) == as_set(spark.createDataFrame([(None, 5), (13, 6)], "equipment_id INT, sensor_id INT"))


def test_only_json_numbers_carry_a_sign(spark):
    content = '[{"equipment_id":"-5"},{"equipment_id":-6},{"equipment_id":" 7 "},{"equipment_id":8.0},{"equipment_id":null}]'
    files = spark.createDataFrame([("f", content, None)], EQUIPMENT_FILES)
    ids = [r["equipment_id"] for r in conform.raw_equipment(files).collect()]
    assert ids == [None, -6, 7, None, None]
