"""JSON files cut into many blocks give the records that a plain JSON reader finds. All records are made up."""

import json
import os
import random

import pytest

from vocabgap.plans.ingest import ResponsesTable, load_dump
from vocabgap.sources.json_dump import BROKEN_FILE, read_large_envelopes, read_record_lines

VALUES = [None, 1, 2.5, True, "", "a}b{", 'q"x\\', "[,]{", "é\n,", "\\", [], {}, [1, [2]], {"k": "}"}, "z" * 300]


@pytest.fixture()
def small_blocks(spark):
    """Files are cut every 150 bytes or so."""
    options = {"spark.sql.files.maxPartitionBytes": "150", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def made_up_records(rng, count):
    one = lambda: {"question_id": rng.choice(VALUES), "b": {"c": rng.choice(VALUES)}}
    return [rng.choice([one(), one(), one(), None, 5, "x,y", [1, "}"]]) for _ in range(count)]


def found(rows):
    files = {}
    for row in rows:
        files.setdefault(os.path.basename(row["file_path"]), {})[row["pos"]] = row["record"]
    return files


def test_documents_of_many_blocks(spark, scratch, small_blocks):
    rng = random.Random(1)
    documents = {
        "plain.json": {"responses": made_up_records(rng, 40)},
        "others.json": {"meta": {"v": [1, 2], "t": "}]"}, "n": 3, "responses": made_up_records(rng, 12), "after": [{"x": 1}, 2], "e": {}},
        "empty.json": {"after": [{"x": 1}, 2], "responses": []},
        "one.json": {"responses": [7]},
        "none.json": {"other": [1, 2]},
        "object.json": {"responses": {"a": 1}},
    }
    texts = {name: json.dumps(document, ensure_ascii=name < "o", indent=1 if name == "others.json" else None) for name, document in documents.items()}
    texts["plain.json"] += "\n"
    whole = texts["others.json"]
    broken = {
        "cut.json": whole[:-40], "no_brace.json": whole.rstrip()[:-1], "line_end_only.json": whole.rstrip()[:-1] + "\n", "more.json": whole + "]",
        "comma.json": '{"x": [1,], "responses": [1]}', "comma_first.json": '{"responses": [,1]}', "colon.json": '{"responses" [1]}', "nothing.json": " ",
    }
    for name, text in (texts | broken).items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write(text)
    files = found(read_large_envelopes(spark, scratch).collect())
    for name, document in documents.items():
        expected = document.get("responses", [])
        records = files.get(name, {})
        assert [json.loads(records[i]) for i in sorted(records)] == (expected if isinstance(expected, list) else []), name
        assert sorted(records) == list(range(len(records)))
    unparsable = lambda text: not text.strip(" ,")
    for name in broken:
        assert BROKEN_FILE in files[name] or any(unparsable(text) for text in files[name].values()), name


def test_lines_keep_their_number(spark, scratch, small_blocks):
    lines = [json.dumps({"n": i, "t": "x" * (i % 90)}) for i in range(60)]
    lines[7] = ""
    with open(os.path.join(scratch, "a.jsonl"), "w", encoding="utf-8", newline="") as file:
        file.write("\r\n".join(lines) + "\r\n")
    records = found(read_record_lines(spark, scratch).collect())["a.jsonl"]
    assert records == {i: line for i, line in enumerate(lines) if line}


@pytest.mark.parametrize("json_lines", [False, True])
def test_a_dump_loads_all_or_nothing(spark, scratch, json_lines):
    record = {"question_id": 12, "question": "q", "score": "0.5", "timestamp": 2.5}
    records = [record, {"question": "q"}, None, record | {"source": "s"}]
    texts = [json.dumps(r) for r in records]
    for name, lines, accepted in [("good", texts, [0, 3]), ("bad", [*texts, '{"question_id": 1'], [])]:
        folder = os.path.join(scratch, name)
        os.makedirs(folder)
        with open(os.path.join(folder, "dump"), "w", encoding="utf-8") as file:
            file.write("\n".join(lines) if json_lines else '{"responses": [' + ",".join(lines) + "]}")
        table = ResponsesTable(spark, [], os.path.join(scratch, f"{name} table"))
        rows = load_dump(spark, folder, table, json_lines, os.path.join(scratch, f"{name} rejects")).collect()
        assert sorted((r["pos"], r["question_id"], r["score"], r["timestamp"]) for r in rows) == [(i, "12", 0.5, 3) for i in accepted]
        assert table.read().count() == len(accepted)
        assert spark.read.parquet(os.path.join(scratch, f"{name} rejects")).count() >= 1
