from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tabflow.queries.preparation import prepare_export, prepare_splits
from tabflow.queries.rentals import RENTALS, table
from tabflow.sources.csv_files import (
    CSV_OPTIONS,
    CsvDataset,
    read_dataset,
    read_csv,
    read_lines,
    read_splits,
    write_splits,
)
from tabflow.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    frame,
    get_physical_plan,
    session_settings,
)

TABLE_SCHEMA = "code_version string, data_version string, n int"


@pytest.fixture
def versioned(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path), "numbers", TABLE_SCHEMA, ["code_version", "data_version"]
    )


def test_unwritten_table_reads_as_empty(versioned):
    assert versioned.read().columns == ["code_version", "data_version", "n"]
    assert versioned.read(code_version="v1").isEmpty()


def test_replace_overwrites_only_target_partitions(spark, versioned, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    versioned.replace(
        frame(spark, TABLE_SCHEMA, [("v1", "a", 1), ("v1", "b", 2), ("v1", "c", 3)])
    )
    mtimes_before = get_file_mtimes(tmp_path / "numbers/code_folder=v1/data_version=a")

    versioned.replace(
        frame(spark, TABLE_SCHEMA, [("v1", "b", 20)]),
        [("v1", version) for version in "bcd"],
    )

    assert_same_rows(versioned.read(), [("v1", "a", 1), ("v1", "b", 20)])
    assert mtimes_before and mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert versioned.exists("v1", "d")
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("name", ["notes.txt", "partners.csv", "p"])
def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path, name):
    (tmp_path / "test").mkdir()
    (tmp_path / "test" / name).write_text("someone's own file")
    df = frame(spark, "n int, split string", [(1, "train")])
    with pytest.raises(FileExistsError):
        write_splits(df, str(tmp_path))
    with pytest.raises(FileExistsError):
        VersionedTable(spark, str(tmp_path), "test", df.schema).replace(df)
    assert sorted(path.name for path in tmp_path.rglob("*")) == [name, "test"]


def test_supports_arbitrary_version_strings(spark, versioned):
    rows = [("", "007", 1), ("..", "a/b=c", 2), ("é" * 300, "50% [x]*", 3)]
    versioned.replace(frame(spark, TABLE_SCHEMA, rows), [row[:2] for row in rows])
    assert_same_rows(versioned.read(), rows)
    for row in rows:
        assert_same_rows(
            versioned.read(code_version=row[0], data_version=row[1]), [row]
        )


def test_prepare_export_accepts_csv_and_overwrites_splits_on_rerun(
    spark, awkward_dir, tmp_path
):
    raw_df = table(spark, awkward_dir, "raw_rentals")
    output_dir = tmp_path / "prepared"
    raw_df.write.options(**CSV_OPTIONS).csv(str(tmp_path / "export"))
    from_csv = prepare_export(
        spark, CsvDataset(str(tmp_path / "export"), multi_line=True), str(output_dir)
    )
    assert_same_rows(from_csv, prepare_splits(spark, awkward_dir))

    assert (
        prepare_export(spark, raw_df.filter("row_id = 1"), str(output_dir)).count() == 1
    )
    headers = {
        (path.parent.name, path.read_text().splitlines()[0])
        for path in get_file_mtimes(output_dir)
    }
    assert headers == {
        (split, ",".join(["row_id", *RENTALS.columns]))
        for split in ("train", "val", "test")
    }


@pytest.mark.parametrize("line_breaks", ["", "\n\r"])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, line_breaks):
    chars = [
        "a",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\0",
        "#",
        "\ufeff",
        "\u2028",
        *line_breaks,
    ]
    texts = [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(chars, repeat=length)
    ]
    schema = "id int, inner string, last string"
    rows = [(i, text, text, "train") for i, text in enumerate(texts)]
    write_splits(frame(spark, f"{schema}, split string", rows), str(tmp_path))
    assert_same_rows(
        read_splits(spark, str(tmp_path), schema, multi_line=bool(line_breaks)), rows
    )


def test_csv_schema_is_inferred_from_full_train_split_only(spark, tmp_path):
    (tmp_path / "train.csv").write_text(
        "at,size,level,blank\n2024-01-01 00:00:00,1,2,\n\n1d,NA,NaN,\n"
    )
    (tmp_path / "test.csv").write_text("at,size,level,blank\nn/a,3,n/a,7\n")
    df = read_dataset(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "string",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert_same_rows(df.filter("split = 'test'"), [("n/a", 3, None, "7", "test")])

    (tmp_path / "val.csv").write_text("at,size,level,blank\nx,1.5,1,\n")
    with pytest.raises(Exception, match="size must be bigint, but holds 1.5"):
        read_dataset(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("line", ['1,"unclosed', '1,stray"quote', "1", "1,2,3"])
def test_malformed_record_fails_read_without_dropping_rows(spark, tmp_path, line):
    # The first record is corrupted on purpose.
    (tmp_path / "notes.csv").write_text(f"id,note\n{line}\n" + "2,fine\n" * 99)
    df = read_csv(spark, str(tmp_path), "id bigint, note string")
    assert df.count() == 100
    with pytest.raises(Exception, match="Not a record of 2 fields in .*notes.csv"):
        df.select("id").collect()


def test_csv_file_is_split_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text("n\n" + "".join(f"{i}\n" for i in range(2000)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = (
            read_dataset(spark, str(tmp_path))
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted(row.n for row in rows) == list(range(2000))
    assert len({row.task for row in rows}) > 5


def test_header_schema_mismatch_fails_read(spark, tmp_path):
    (tmp_path / "fitting.csv").write_text("a,b\n1,2\n3,4\n")
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="swapped.csv"):
        read_csv(spark, str(tmp_path), "a bigint, b bigint").collect()
    with pytest.raises(ValueError, match="swapped.csv must start with a header"):
        read_csv(spark, str(tmp_path / "swapped.csv"), "a bigint, b bigint")


def test_line_numbers_are_consecutive_across_file_blocks(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"{line_no}\r\n" for line_no in range(1, 2001))
    )
    (tmp_path / "short.csv").write_text("1\n\n3")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, str(tmp_path)).selectExpr(
            "right(file_id, 8)", "line_no", "line"
        )
        rows = lines_df.collect()
    short_file_rows = [("hort.csv", 1, "1"), ("hort.csv", 2, ""), ("hort.csv", 3, "3")]
    assert_same_rows(
        rows,
        short_file_rows
        + [("long.csv", line_no, str(line_no)) for line_no in range(1, 2001)],
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        lines_df
    ) and "ExistingRDD" not in get_physical_plan(lines_df)
