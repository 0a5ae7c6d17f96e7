import re

import pytest

from tests.llm.corpora import documents, edge_case_rows, normalized_words, generate_text
from tests.support import assert_same_rows, rows
from tillwise.llm import licenses
from tillwise.llm.licenses import (
    BASE_TEMPLATES,
    TEMPLATES,
    LicenseTemplate,
    scan_licenses,
)

NOTICE = next(
    template.text for template in TEMPLATES if template.text.startswith("Permission")
)


def brute_force_license_scan(text, templates):
    words = normalized_words(text)
    phrases = [normalized_words(template.text) for template in templates]
    matches = [
        (start, i)
        for start in range(len(words))
        for i, phrase in enumerate(phrases)
        if words[start : start + len(phrase)] == phrase
    ]
    return len(words), matches


def test_finds_all_exact_matches_in_edge_case_rows(spark):
    templates = (*BASE_TEMPLATES, LicenseTemplate("echo", "la la la la"))
    records = [
        *edge_case_rows(),
        (1, "CC BY-NC cc by nc,cc_by_nc"),
        (1, "CC BY-NC cc by nc,cc_by_nc"),
        (1, "under the MIT licence; under the MIT, the MIT license"),
        (2, "la " * 7),
        (
            None,
            f"{generate_text(1, 20_000)} Apache License, Version 2.0, under the mit license",
        ),
    ]
    scan_rows = rows(scan_licenses(documents(spark, records), templates))
    actual = [
        (doc_id, n_words, [(match["start"], match["template"]) for match in matches])
        for doc_id, n_words, matches in scan_rows
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, *brute_force_license_scan(text, templates))
            for doc_id, text in records
        ],
    )


def test_matches_edited_notice_as_one_span_and_ignores_scattered_fragments(spark):
    edited = NOTICE.replace("to any person", "to any natural person").replace(
        "documentation files", "files"
    )
    words = NOTICE.split()
    scattered = " ".join(
        f"{' '.join(words[start : start + 6])} {generate_text(start, 20)}"
        for start in range(0, 30, 6)
    )
    records = [
        (1, f"{generate_text(1, 10)} {edited} {generate_text(2)}"),
        (2, scattered),
        (3, "GNU General Public License, version 2"),
    ]
    matches_by_doc = dict(
        rows(scan_licenses(documents(spark, records)), "doc_id", "matches")
    )
    (match,) = matches_by_doc[1]
    assert (match["label"], match["start"], match["end"]) == (
        "mit",
        10,
        10 + len(normalized_words(edited)),
    )
    assert 0.9 < match["score"] < 1 and not match["exact"]
    assert matches_by_doc[2] == [] and [
        match["label"] for match in matches_by_doc[3]
    ] == ["gpl-2"]


def test_scan_plan_has_no_python_udfs(spark, monkeypatch, capsys):
    monkeypatch.setattr(licenses, "materialize", lambda df: df)
    scan_licenses(documents(spark, [(1, "text")])).explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_empty_input_returns_no_rows_and_short_templates_are_rejected(spark):
    assert rows(scan_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("mit", "MIT License")])
