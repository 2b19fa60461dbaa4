"""Personal data, licences, the source mix and the whole pipeline."""

import os

from corpus import SCHEMA, no_documents, odd_documents, odd_rows, prose

import corpus_pipeline
from basketlab.llm import licenses, mixing, personal_data


def test_personal_data_spans():
    # All addresses and numbers are made up for the test.
    text = "é mail a.b@x-1.example.org, ip 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111 call +1 (555) 010-0199. IBAN GB82 WEST 1234 5698 7654 32"
    spans = personal_data.find_spans(text)
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in spans] == [
        ("email", "a.b@x-1.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert personal_data.find_spans("4111 1111 1111 1112 GB83 WEST 1234 5698 7654 32 a@b +1 55; 078-05-1120") == []
    assert [s["kind"] for s in personal_data.find_spans("social security 078-05-1120")] == ["ssn"]
    assert personal_data.find_spans("1" * 200_000 + "@" * 1000 + "a." * 50_000) == []


def test_account_numbers_end_before_the_next_word():
    # Well-known example numbers, in sentences made up for the test.
    austria, belgium = "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034"
    for number, text in [(austria, f"{austria} BIC: X"), (belgium, f"{belgium} EUR 20"), (belgium, f"{belgium} BANK SWIFT"), (belgium, f"AB12 CDEF GHIJ {belgium}")]:
        assert [text[s["start"] : s["end"]] for s in personal_data.find_spans(text) if s["kind"] == "iban"] == [number]
        assert number not in personal_data._redacted(text)
    both = f"{belgium} {austria}"
    assert [both[s["start"] : s["end"]] for s in personal_data.find_spans(both) if s["kind"] == "iban"] == [belgium, austria]


def test_personal_data_tables(spark):
    rows = {r.doc_id: r for r in personal_data.personal_data_report(odd_documents(spark)).collect()}
    assert all(r.spans == "" and r.n_email == 0 for r in rows.values()) and len(rows) == len({r[0] for r in odd_rows()})
    docs = spark.createDataFrame([(1, "to x@y.example.com now", "en", "a", 22, "s", "t", "u")], SCHEMA).unionByName(odd_documents(spark))
    clean = personal_data.redact(docs)
    assert clean.columns == docs.columns
    by_id = {r.doc_id: r for r in clean.where("n_chars = 14").collect()}
    assert by_id[1].text == "to [EMAIL] now" and by_id[1].score == "s"
    assert clean.where("text is null").count() == 1
    assert personal_data.find_personal_data(no_documents(spark)).count() == 0


def test_licenses(spark):
    notice = licenses.NOTICES[4][1]
    dropped = notice.replace("any person ", "")
    rows = [(100, f"{prose(1, 20)} MIT-License, {prose(2, 9)} mit license"), (101, f"{prose(3, 50)} {dropped} {prose(4, 50)}"), (102, "general public\nlicense"), (103, "public license general")]
    docs = spark.createDataFrame([(*r, None, None, None, "a", "b", "c") for r in rows], SCHEMA).unionByName(odd_documents(spark))
    found = {r.doc_id: r for r in licenses.license_report(docs).collect()}
    assert (found[100].n_base, found[100].first_word, found[100].last_word, found[100].base_labels) == (2, 20, 31, "mit")
    assert (found[101].n_base, found[101].first_word, found[101].labels) == (0, None, "mit-notice") and found[101].score > 0.6
    assert (found[102].base_labels, found[102].labels, found[103].labels) == ("gpl", "gpl", "")
    assert licenses.license_report(docs).count() == len(odd_rows()) + 4
    assert licenses.license_report(no_documents(spark)).count() == 0


def test_source_targets_equal_step_by_step_sharing(spark):
    sizes = {"a": 100, "b": 900, "c": 50, "d": 400, "é": 10, None: 700}
    rows = {r.target_source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source STRING, size BIGINT")).collect()}
    weight = dict(zip(["a", "b", "c", "d", "é", None], [3, 1, 2, 3, 1, 2]))
    target, left, open_sources = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values()), set(sizes)
    while left > 1e-9:
        total = sum(weight[s] for s in open_sources)
        share = {s: left * weight[s] / total for s in open_sources}
        left = 0.0
        for s, more in share.items():
            target[s] += more
            if target[s] > 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                open_sources.discard(s)
    assert all(abs(rows[s] - target[s]) < 1e-6 for s in sizes)


def test_mix(spark):
    docs = spark.createDataFrame([(k, prose(k, 20 + k % 90), None, "abc"[k % 3], None, "s", "t", "u") for k in range(900)], SCHEMA)
    report = mixing.mix_report(docs)
    rows = report.collect()
    assert rows == report.collect() or sorted(rows) == sorted(report.collect())
    by_target = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        by_target[r.target] = by_target.get(r.target, 0) + r.taken
    assert all(abs(taken - target) <= 0.03 * target for target, taken in by_target.items())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix_report(odd_documents(spark)).count() == len(odd_rows())
    assert mixing.mix(no_documents(spark)).count() == 0


def test_pipeline(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == docs.columns and 0 < result.count() < 2 * docs.count()
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_documents(spark), folder).columns == odd_documents(spark).columns, name
        assert stage(spark, no_documents(spark), folder).count() == 0, name


def test_stages_take_any_column_names_and_missing_ids(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    item = max(spark.read.parquet(f"{folder}/benchmark.parquet").collect(), key=lambda r: len(r.text)).text
    rows = [(None, f"{prose(1, 30)} {item} {prose(2, 30)}", "a", 1, 2, 3), (None, prose(3, 60), "a", 4, 5, 6), (7, prose(4, 60), None, 7, 8, 9)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING, `a.b` INT, _toxic INT, _clean INT")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        clean = {tuple(r[3:]) for r in kept.collect()}
        if name == "benchmark leaks":
            assert clean == {(4, 5, 6), (7, 8, 9)}
        elif name != "source mix":
            assert clean == {r[3:] for r in rows}, name
