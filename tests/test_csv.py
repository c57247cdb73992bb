"""Tests for quoted multiline CSV. All malformed input is synthetic."""

import random

import pytest

from reeltally.plans import exports
from reeltally.sources import large_csv, quoted_csv
from tests.awkward import BOM, HEADER
from tests.support import collect_sorted_rows, settings


def parse_by_character(content):
    """Parse CSV records one character at a time, as a reference implementation of the dialect."""
    text = content.removeprefix(BOM)
    records, pos = [], 0

    def at_line_end():
        return pos >= len(text) or text.startswith(("\n", "\r\n"), pos)

    while pos < len(text):
        record = []
        while not at_line_end():
            value = ""
            if text.startswith('"', pos):
                pos += 1
                while pos < len(text) and (
                    text[pos] != '"' or text.startswith('""', pos)
                ):
                    value += text[pos]
                    pos += 2 if text[pos] == '"' else 1
                pos += 1
            while not at_line_end() and text[pos] != ",":
                value += text[pos]
                pos += 1
            record.append(value or None)
            if at_line_end():
                break
            pos += 1
            if at_line_end():
                record.append(None)
        pos += 2 if text.startswith("\r\n", pos) else 1
        if record:
            records.append(record)
    return records


def generate_random_strings(count, length):
    rng = random.Random(length)
    fragments = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ',"',
        '",',
        "\n",
        "\r\n",
        "\r",
        "a",
        "雾",
        " ",
        "\\",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(length))) for _ in range(count)
    ]


def group_values_by_file(records_df):
    records_by_file = {}
    for file_id, record_no, values in collect_sorted_rows(
        records_df.select("file_id", "record_no", "fields")
    ):
        assert record_no == len(records_by_file.setdefault(file_id, []))
        records_by_file[file_id].append(values)
    return records_by_file


def split(spark, contents):
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "file_id int, content string"
    )
    records_by_file = group_values_by_file(quoted_csv.split_records(files_df))
    return [records_by_file.get(file_id, []) for file_id in range(len(contents))]


def test_parses_dialect_edge_cases(spark):
    cases = {
        "": [],
        "\n\r\n": [],
        BOM + '"a",b\r\n\r\nc\n': [["a", "b"], ["c"]],
        '"1,2\r\n3","say ""hi"""': [["1,2\r\n3", 'say "hi"']],
        ',"", ,\n': [[None, None, " ", None]],
        '""\n': [[None]],
        '5" disc, "a,b"': [['5" disc', ' "a', 'b"']],
        '"end\\",a\rb': [["end\\", "a\rb"]],
        'a,"never\nclosed""\n': [["a", 'never\nclosed"\n']],
    }
    assert split(spark, list(cases)) == list(cases.values())
    assert [parse_by_character(content) for content in cases] == list(cases.values())


def test_random_input_matches_reference_parser(spark):
    contents = generate_random_strings(3000, 25)
    assert split(spark, contents) == [
        parse_by_character(content) for content in contents
    ]


def test_large_field_does_not_overflow_stack(spark):
    assert split(spark, ['a,"' + 'x""\n' * 300_000 + '"']) == [
        [["a", 'x"\n' * 300_000]]
    ]


def test_chunk_size_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(large_csv, "CHUNK_BYTES", 7)
    contents = generate_random_strings(200, 60)
    assert split(spark, contents) == [
        parse_by_character(content) for content in contents
    ]


@pytest.mark.parametrize("split_bytes", [300, 100_000])
def test_splitting_large_files_across_tasks_preserves_results(
    spark, tmp_path, split_bytes
):
    contents = generate_random_strings(12, 1500)
    endings = ['"Cut\n', '"Cut', '"Cut\r\n', '"Cut\n\n', "\r", "a\r\n"]
    contents += [bom + "a,b\n" * 80 + ending for bom in ("", BOM) for ending in endings]
    contents += [BOM + '"h"\r\n' + '"' + "line\n" * 200 + '",b\n', "small\n"]
    for index, content in enumerate(contents):
        (tmp_path / f"{index:02}.csv").write_bytes(content.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        actual = group_values_by_file(quoted_csv.read_records(spark, str(tmp_path)))
    assert [actual[path] for path in sorted(actual)] == list(
        map(parse_by_character, contents)
    )


@pytest.mark.usefixtures("as_if_large")
def test_small_batches_and_split_size_change_after_planning_preserve_records(
    spark, tmp_path
):
    contents = ["".join(generate_random_strings(20, 900)), f"a\n{BOM}b\n\n\r\n" * 200]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(content.encode())
    small_batch_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with settings(spark, small_batch_conf):
        records_df = quoted_csv.read_records(spark, str(tmp_path))
    actual = group_values_by_file(records_df)
    assert [actual[path] for path in sorted(actual)] == list(
        map(parse_by_character, contents)
    )


def test_each_file_uses_its_own_header_regardless_of_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_csv, "CHUNK_BYTES", 16)
    (tmp_path / "a.csv").write_text("movie_id,title\n1,One\n")
    (tmp_path / "b.csv").write_text('"long\nname",title,movie_id\n' + "x,Two,2\n" * 40)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        raw_df = exports.read_exports(
            spark, str(tmp_path), True, fields=["movie_id", "title"]
        )
        actual = collect_sorted_rows(
            raw_df.groupBy("movie_id", "title", "ragged").count()
        )
    assert actual == [(1, "One", False, 1), (2, "Two", False, 40)]


def test_unclosed_quote_exceeding_record_size_limit_raises_with_file_name(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(quoted_csv, "WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr(large_csv, "MAX_RECORD_BYTES", 500)
    (tmp_path / "cut.csv").write_text('a\n"open\n' + "b\n" * 300)
    with pytest.raises(ValueError, match=r"record 1 of \S+/cut.csv has 606 bytes"):
        quoted_csv.read_records(spark, str(tmp_path))


def test_published_csv_round_trips(spark, tmp_path):
    texts = [
        *generate_random_strings(400, 12),
        "  ",
        "#x",
        "\x00",
        "\\N",
        "null",
        BOM,
        None,
    ]
    df = spark.createDataFrame(
        [(text, text) for text in texts], "first string, last string"
    )
    output_dir = quoted_csv.publish_csv(df, str(tmp_path))
    files = group_values_by_file(quoted_csv.read_records(spark, output_dir)).values()
    assert all(records[0] == ["first", "last"] for records in files)
    actual = [record for records in files for record in records[1:]]
    assert sorted(actual, key=repr) == sorted(
        ([text or None] * 2 for text in texts), key=repr
    )


def test_republishing_replaces_export(spark, tmp_path):
    for ids in ([1, 2], [3]):
        quoted_csv.publish_csv(
            spark.createDataFrame(zip(ids), "movie_id bigint"), str(tmp_path)
        )
    assert collect_sorted_rows(
        exports.read_exports(spark, str(tmp_path)).select("movie_id")
    ) == [(3,)]


@pytest.mark.parametrize("location", ["", "day/b.csv", "*/*.csv"])
def test_location_accepts_directory_file_or_glob(spark, tmp_path, location):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "b.csv").write_text(f"{HEADER}\n5,Five\n")
    raw_df = exports.read_exports(spark, str(tmp_path / location))
    assert collect_sorted_rows(
        raw_df.select("record_no", "movie_id", "title", "ragged")
    ) == [(1, 5, "Five", True)]


def test_file_load_is_idempotent(spark, tmp_path):
    def load(*file_ids):
        files = [(file_id, f"{HEADER}\n7,Same\n7,Same\n") for file_id in file_ids]
        files_df = spark.createDataFrame(files, "file_id bigint, content string")
        loaded_df = exports.load(files_df, str(tmp_path))
        return collect_sorted_rows(loaded_df.select("file_id", "record_no"))

    assert load(1) == [(1, 1), (1, 2)]
    assert load(1, 2) == load(2) == [(1, 1), (1, 2), (2, 1), (2, 2)]
