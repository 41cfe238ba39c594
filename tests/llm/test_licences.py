"""Tests for the licence scan, using synthetic licence notices."""

from string import ascii_lowercase

import pytest

from foliomill.llm import jobs, jobs_sql
from foliomill.llm.licence_templates import BASE_PHRASES, NOTICES, Template
from foliomill.llm.licences import scan_licences
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    plain_words,
    generate_text,
    to_sorted_tuples,
)

LICENCE_GRANT_TEXT = NOTICES[0].text


def collect_matches(spark, texts, **options):
    matches_by_doc = dict(
        scan_licences(documents(spark, list(enumerate(texts))), **options)
        .drop("n_words")
        .collect()
    )
    return [matches_by_doc[doc_id] for doc_id in range(len(texts))]


def test_base_phrase_results_match_sql(spark, sample, sql):
    report = jobs.licence_scan(spark, sample)
    assert_same_rows(report.drop("labels", "score"), sql(jobs_sql.BASE_LICENCE_PHRASES))
    for row in report.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (0.7 <= row.score <= 1) if row.labels else row.score == 0


def test_scan_plan_has_no_shuffle_or_python_udf(spark, sample, capsys):
    jobs.licence_scan(spark, sample).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert plan.count("regexp_extract_all") == 1


def test_every_template_matches_its_own_text(spark):
    templates = (*BASE_PHRASES, *NOTICES)
    texts = [
        f"{generate_text(7, 1)}\n# {template.text.upper()}" for template in templates
    ]
    for index, (template, matches) in enumerate(
        zip(templates, collect_matches(spark, texts))
    ):
        assert (7, index, template.label, 1.0) in matches


def test_reworded_notice_matches_unless_key_phrase_is_missing(spark):
    reworded = LICENCE_GRANT_TEXT.replace(
        "any person", "each and every person"
    ).replace("files", "texts")
    texts = [
        reworded,
        LICENCE_GRANT_TEXT.replace("without restriction", "with restriction"),
        LICENCE_GRANT_TEXT[:60],
    ]
    (match,), *others = collect_matches(spark, texts)
    assert match.label == "mit" and 0.7 < match.score < 1 and others == [[], []]


def test_phrase_matches_all_exact_occurrences_only(spark):
    texts = [
        "CC-BY-NC, cc_by/nc",
        "cc by the nc",
        "by nc",
        "acc by nc",
        "under the MİT license",
    ]
    exact_matches, *others = collect_matches(spark, texts)
    assert [match.word for match in exact_matches] == [0, 3] and not any(others)


def test_edge_case_rows_are_fully_scanned(spark):
    rows = [*make_edge_case_rows(), (1, generate_text(50_000, 1) + " cc by nc")]
    scanned = scan_licences(documents(spark, rows)).selectExpr(
        "doc_id", "n_words", "matches.word"
    )
    expected = [
        (row[0], len(plain_words(row[1])), [50_000] * (row[0] == 1)) for row in rows
    ]
    assert to_sorted_tuples(scanned) == to_sorted_tuples(expected)
    assert scan_licences(documents(spark, [])).collect() == []


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="not in its template"):
        collect_matches(
            spark, ["a"], templates=[Template("own", "use it freely", ("do not use",))]
        )


def test_scan_plan_uses_lower_instead_of_translate(spark, capsys, monkeypatch):
    monkeypatch.setattr("foliomill.llm.licences.materialize", lambda df: df)
    scan_licences(documents(spark, [(1, "CC BY-NC")])).explain()
    plan = capsys.readouterr().out
    assert plan.count("lower(") == 1 and "translate(" not in plan


def test_each_text_is_read_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(row):
        read_count.add(1)
        return row

    rdd = spark.sparkContext.parallelize(
        [(1, LICENCE_GRANT_TEXT), (1, "no notice"), (None, None)], 1
    )
    scanned = scan_licences(
        spark.createDataFrame(rdd.map(count_read), "doc_id long, text string")
    )
    actual = scanned.select("doc_id", "matches.label")
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [(1, ["mit"]), (1, []), (None, [])]
    )
    assert read_count.value == 3


def test_stores_only_licence_words_with_positions_only_for_candidates(spark):
    scanned = scan_licences(
        documents(spark, [(1, "Photo: CC BY-NC, 1999"), (2, "Photo by me")])
    )
    stored = spark.read.parquet(*scanned.inputFiles()).select("held", "outline")
    assert to_sorted_tuples(stored) == [
        (["by"], ""),
        (["cc", "by", "nc"], "X cc by nc X"),
    ]


def test_out_of_vocabulary_placeholder_matches_no_template(spark):
    templates = [Template("x", "X licence")]
    results = collect_matches(
        spark, ["x, any licence", "X licence"], templates=templates
    )
    assert [len(matches) for matches in results] == [0, 1]


def test_case_folding_is_ascii_only(spark):
    texts = [
        "KIT",
        "\N{KELVIN SIGN}IT",
        "KİT",
        "KI\N{COMBINING DOT ABOVE}T",
        "CAFé",
        "CAFÉ",
        None,
    ]
    kit = Template("kit", "kit")
    cafe = Template("cafe", "café")
    for templates, expected in (([kit], ["KIT"]), ([kit, cafe], ["KIT", "CAFé"])):
        results = collect_matches(spark, texts, templates=templates)
        assert [text for text, matches in zip(texts, results) if matches] == expected


def test_non_ascii_characters_are_not_treated_as_separators_or_ascii_letters(spark):
    non_ascii_chars = [
        chr(code) for code in range(0x80, 0x20000) if not 0xD800 <= code < 0xE000
    ]
    templates = [Template(letter, letter) for letter in ascii_lowercase]
    scanned = scan_licences(
        documents(spark, [(1, " ".join(non_ascii_chars))]), templates
    )
    assert scanned.collect() == [(1, len(non_ascii_chars), [])]


def test_invalid_utf8_is_treated_as_word_characters(spark):
    # Synthetic texts containing invalid UTF-8.
    texts = [
        b"\xe2\x84 CC BY NC",
        b"\xf0CC BY NC",
        b"\xc3 \xff\xfe.\xed\xa0\x80 CC BY NC \xe2",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text binary")
    scanned = scan_licences(docs.withColumn("text", docs.text.cast("string")))
    actual = scanned.selectExpr("doc_id", "n_words", "matches.word")
    assert to_sorted_tuples(actual) == [(0, 4, [1]), (1, 3, []), (2, 7, [3])]
