"""Whole loads: a rerun changes nothing; side reports of the parsers."""

from pyspark.sql import functions as F

from conftest import data_dir
from loomstat.operators.tables import TableStore
from loomstat.plans import music, sleep
from loomstat.sources import landed
from loomstat.sources.cars import parse_car_lines, reject_report


def test_refresh_twice_changes_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "music"))
    d = data_dir("odd")
    first = {r.table_name: r.row_count for r in music.refresh(spark, d, store).collect()}
    snap1 = {s.name: sorted(map(tuple, store.read(s).collect()), key=str) for s in music.TABLE_ORDER}
    second = {r.table_name: r.row_count for r in music.refresh(spark, d, store).collect()}
    snap2 = {s.name: sorted(map(tuple, store.read(s).collect()), key=str) for s in music.TABLE_ORDER}
    assert first == second
    assert snap1 == snap2
    assert set(first) == {s.name for s in music.TABLE_ORDER}


def test_staged_snapshot_is_invisible_until_committed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    spec = music.COUNTRY
    store.write(spec, spark.createDataFrame([(1, "a")], spec.schema))
    path = store.stage(spec, spark.createDataFrame([(1, "a"), (2, "b")], spec.schema))
    assert store.read(spec).count() == 1
    store.commit(path)
    assert store.read(spec).count() == 2


def test_constraint_report_names_real_rules(spark):
    report = music.music_constraint_report_job(spark, data_dir("odd")).collect()
    rules = {r.rule for r in report}
    assert rules <= {"not_null", "primary_key", "foreign_key", "length", "hash_collision"}
    assert all(r.violations > 0 for r in report)
    # names over 255 characters and missing listeners are caught before quarantine
    assert any(r.table_name == "artists" for r in report)


def test_car_parser_quarantines_and_reports_question_marks(spark):
    lines = spark.createDataFrame([
        (1, '18.0   8   307.0      130.0      3504.      12.0   70  1\t"chevelle malibu"'),
        (2, '25.0   4   98.00      ?          2046.      19.0   71  1\t"ford pinto"'),
        (3, '25.0   4   98.00      93.0       2046.      19.0   71  1'),              # name lost
        (4, ''),                                                                    # empty line
        (5, '15.0\t8\t350.0\t165.0\t3693.\t11.5\t70\t1\t"buick skylark 320"'),       # tabs
        (6, '9.x   8   307.0      130.0      3504.      12.0   70  1\t"bad number"'),
    ], "line_id long, line string")  # made-up lines for the test
    p = parse_car_lines(lines)
    assert sorted(r.line_id for r in p.cars.collect()) == [1, 2, 5]
    assert sorted(r.line_id for r in p.quarantine.collect()) == [3, 4, 6]
    hp = {r.line_id: r.horsepower for r in p.cars.collect()}
    assert hp[2] is None and hp[5] == 165.0
    assert [(r.line_id, r.column_name) for r in p.missing_cells.collect()] == [(2, "horsepower")]
    row = p.cars.where("line_id = 1").first()
    assert (row.cylinders, row.model_year, row.car_name) == (8, 70, '"chevelle malibu"')


def test_sleep_pressure_report_and_split(spark):
    recs = landed.sleep_records(spark, data_dir("odd"))
    bad = sleep.bad_pressure(recs)
    clean = sleep.clean(recs)
    ids = [r.person_id for r in bad.collect()]
    if ids:
        assert clean.where(F.col("person_id").isin(ids) & F.col("systolic").isNotNull()).count() == 0
    spaced = spark.createDataFrame([(1, "126 / 83"), (2, "126/83"), (3, "12x/83"), (4, None)],
                                   "person_id long, blood_pressure string")
    base = spaced.select("person_id", "blood_pressure", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("gender", "string"), ("age", "int"), ("occupation", "string"), ("sleep_duration", "double"),
        ("quality_of_sleep", "int"), ("physical_activity_level", "int"), ("stress_level", "int"),
        ("bmi_category", "string"), ("heart_rate", "int"), ("daily_steps", "int"), ("sleep_disorder", "string")]])
    got = {r.person_id: (r.systolic, r.diastolic) for r in sleep.clean(base).collect()}
    assert got == {1: (126, 83), 2: (126, 83), 3: (None, None), 4: (None, None)}
    assert [r.person_id for r in sleep.bad_pressure(base).collect()] == [3]


def test_car_parser_sets_odd_numbers_aside(spark):
    rest = ' 8 307.0 130.0 3504. 12.0 70 1\t"made up car"'
    lines = spark.createDataFrame(
        [(1, "18.0" + rest), (2, "NaN" + rest), (3, "12d" + rest), (4, '18 1e12 307 130 3504 12 70 1 "x"'),
         (5, '18 99999999999 307 ? 3504 12 70 1 "x"'), (6, None), (7, '18 8 307 ? 3504 12 70 1 "x"')], "line_id long, line string")
    assert [r.line_id for r in parse_car_lines(lines).cars.orderBy("line_id").collect()] == [1, 7]
    report = {r.line_id: (r.reason, r.column_name) for r in reject_report(lines).collect()}
    assert report == {2: ("not_a_number", "mpg"), 3: ("not_a_number", "mpg"), 4: ("not_a_number", "cylinders"),
                      5: ("not_a_number", "cylinders"), 6: ("empty", None), 7: ("missing_cell", "horsepower")}
