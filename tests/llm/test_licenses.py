"""Test license name detection at any position and fuzzy matching of license notices."""

from starcast.llm import sql
from starcast.llm.license_templates import TEMPLATES, Template
from starcast.llm.licenses import LicenseIndex, scan_licenses
from starcast.llm.queries import license_labels
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    collect_sorted_ids,
    make_edge_case_documents,
    random_text,
    run_sql,
    write_data_folder,
)

BSD_LICENSE_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:"
)


def assert_matches_sql(spark, data_dir: str) -> None:
    expected = run_sql(spark, sql.LICENSE_NAME_PLACES, data_dir, "documents")
    labels_df = license_labels(spark, data_dir)
    assert_same_rows(labels_df.select(expected.column_names), expected)
    for row in labels_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0.7 <= row.score <= 1) if row.labels else row.score == 0


def test_sample_documents_match_sql(spark, small_dir):
    assert_matches_sql(spark, small_dir)


def test_edge_case_texts_match_sql(spark, tmp_path):
    texts = [
        "MIT\nLICENSE mit_license, mit mit license license",
        "ends with mit",
        "license comes first; general general public license apache-license",
        "permit licenses émit license general public apache",
    ]
    docs = make_documents(spark, [*texts, *EDGE_CASE_TEXTS[:8]]).coalesce(1)
    assert_matches_sql(spark, write_data_folder(tmp_path, documents=docs))


def test_every_template_matches_at_correct_offset(spark):
    texts = [
        f"{random_text(i, 7)} {template.text} {random_text(i)}"
        for i, template in enumerate(TEMPLATES)
    ]
    for template_id, row in collect_by_id(
        scan_licenses(make_documents(spark, texts))
    ).items():
        assert (7, TEMPLATES[template_id].label, template_id, 1.0) in row.matches


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    texts = [
        BSD_LICENSE_TEXT.replace(
            "with or without modification", "changed or not, by anyone at all"
        ),
        BSD_LICENSE_TEXT.replace("are permitted", "are not permitted"),
        BSD_LICENSE_TEXT.replace("modification,", random_text("filler", 40)),
        " ".join(reversed(BSD_LICENSE_TEXT.split())),
        "Licensed under CC BY-NC-SA 4.0.",
        f"{random_text('long', 30_000)} {BSD_LICENSE_TEXT}",
    ]
    rows_by_id = collect_by_id(scan_licenses(make_documents(spark, texts)))
    labels = [
        [match.label for match in rows_by_id[i].matches] for i in range(len(texts))
    ]
    assert labels == [["bsd"], [], [], [], ["cc-by-nc-sa"], ["bsd"]]
    assert (
        rows_by_id[0].matches[0].score < 1 and rows_by_id[5].matches[0].start == 30_000
    )


def test_template_is_indexed_by_rarest_keyword(spark):
    docs = make_documents(spark, ["free to use", "free for all", "to share"])
    index = LicenseIndex.build(docs, [Template("own", "[free to share] forever")])
    assert [index.vocabulary[word_id - 1].as_py() for word_id in index.patterns] == [
        b"share"
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    assert collect_sorted_ids(
        scan_licenses(docs).filter("size(matches) = 0")
    ) == collect_sorted_ids(docs)
    assert scan_licenses(make_documents(spark, [])).collect() == []
