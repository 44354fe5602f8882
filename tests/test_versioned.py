import pytest
from pyspark.errors import SparkRuntimeException

from flightmart.sources import filesystem, versioned
from flightmart.sources.versioned import UNDATED, VersionedTable
from tests.builders import values
from tests.compare import get_physical_plan
from tests.faults import Stop, inject_failure

MONDAY, TUESDAY = "2020-01-06", "2020-01-07"


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        values_sql = ", ".join(
            f"(try_cast('{day}' AS date), {number})" for day, number in pairs
        )
        return spark.sql(f"VALUES {values_sql}").toDF("day", "number")

    return make_df


@pytest.fixture
def table(spark, rows, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/a table", "day")
    table.overwrite(rows((MONDAY, 1), (TUESDAY, 2), (UNDATED, 3)))
    return table


def collect_sorted_numbers(rows):
    return sorted(values(rows, "number"))


def test_read_filters_by_day(table):
    assert collect_sorted_numbers(table.read([TUESDAY, UNDATED])) == [2, 3]
    assert collect_sorted_numbers(table.read(["1999-01-01"])) == []
    assert table.days_of(table.read()) == {MONDAY, TUESDAY, UNDATED}


def test_replace_days_preserves_other_days_and_previous_version(table):
    table.replace_days(
        table.read([MONDAY]).selectExpr("day", "number + 10 AS number"), [MONDAY]
    )
    assert collect_sorted_numbers(table.read()) == [2, 3, 11]
    assert collect_sorted_numbers(table.read(version=1)) == [1, 2, 3]


def test_replace_days_with_empty_input_deletes_rows(table):
    table.replace_days(table.read().limit(0), [MONDAY, UNDATED])
    assert collect_sorted_numbers(table.read()) == [2]


def test_append_is_idempotent_per_batch_id(spark, table, rows):
    for batch_id in (0, 0, 1, 1):
        VersionedTable(spark, table.path, "day").append(rows((MONDAY, 7)), batch_id)
    assert collect_sorted_numbers(table.read([MONDAY])) == [1, 7, 7]


def test_failure_before_commit_leaves_table_unchanged(table, rows):
    with inject_failure(filesystem, "publish_text"), pytest.raises(Stop):
        table.overwrite(rows((MONDAY, 9)))
    with pytest.raises(SparkRuntimeException):
        table.overwrite(
            table.read().selectExpr(
                "day", "if(number = 2, raise_error('lost'), number) AS number"
            )
        )
    assert collect_sorted_numbers(table.read()) == [1, 2, 3]


def test_self_overwrite_compacts_table(table, rows):
    table.append(rows((MONDAY, 4)))
    assert len(table.folders_in_use()) == 2
    table.overwrite(table.read())
    assert len(table.folders_in_use()) == 1
    assert collect_sorted_numbers(table.read()) == [1, 2, 3, 4]


def test_append_rejects_schema_mismatch(table):
    with pytest.raises(ValueError, match="number"):
        table.append(table.read().selectExpr("day", "string(number) AS number"))


def test_publish_rejects_existing_version(spark, tmp_path):
    filesystem.publish_text(spark, f"{tmp_path}/1.json", "first é")
    with pytest.raises(FileExistsError):
        filesystem.publish_text(spark, f"{tmp_path}/1.json", "second")
    assert filesystem.read_text(spark, f"{tmp_path}/1.json") == "first é"


def test_replaces_and_reads_many_non_contiguous_days(spark, table):
    year_df = spark.range(365).selectExpr(
        "DATE '2021-01-01' + int(id) AS day", "int(id) AS number"
    )
    even_df = year_df.filter("number % 2 = 0")
    table.append(year_df)
    table.replace_days(
        even_df.selectExpr("day", "-number AS number"), table.days_of(even_df)
    )
    assert collect_sorted_numbers(table.read(table.days_of(even_df))) == list(
        range(-364, 1, 2)
    )
    assert collect_sorted_numbers(table.read()) == sorted(
        [1, 2, 3, *range(-364, 1, 2), *range(1, 365, 2)]
    )


def test_compaction_merges_small_folders_without_stale_or_duplicate_rows(
    table, rows, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_SMALL_FOLDERS", 2)
    table.replace_days(rows((MONDAY, 4)), [MONDAY])
    for _ in range(2):
        table.append(rows((TUESDAY, 5)), batch_id=0)
    assert len(table.folders_in_use()) == 1
    assert collect_sorted_numbers(table.read()) == [2, 3, 4, 5]


def test_compaction_skips_large_folders(table, rows, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_SMALL_FOLDERS", 1)
    monkeypatch.setattr(versioned, "SMALL_FOLDER_BYTES", 1)
    table.append(rows((TUESDAY, 5)))
    assert len(table.folders_in_use()) == 2


def test_small_day_filter_is_pushed_down_to_scan(table):
    assert f"EqualTo(day,{MONDAY})" in get_physical_plan(
        table.read([MONDAY]), "formatted"
    )
