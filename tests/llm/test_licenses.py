"""Tests for license detection on notices unseen in training. Copyright holders are fictional."""

import pytest

from shoptally.llm.licenses.classifier import fit_license_model
from shoptally.llm.licenses.scan import assign_document_licenses, find_license_notices
from tests.llm.corpus import documents, executed_plan, edge_case_rows, generate_prose

NOTICES = {
    "Our code is released under the MIT license; see the file.": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
    "of this software "
    'and associated documentation files (the "Software"), to deal\nin the Software without '
    "restriction, including without limitation the rights\nto use, copy, modify": "MIT",
    "# Copyright 2031 Example Corp. Licensed under the APACHE LICENSE, VERSION 2.0": "Apache",
    "Widget is distributed under the GNU General Public License, version 2 or later.": "GPL",
    "The parser is available under the GNU Lesser General Public License, v2.1.": "LGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photos are licensed under CC BY 4.0 unless noted.": "CC-BY",
    "Text is available under CC BY-SA 3.0.": "CC-BY-SA",
    "Slides licensed under CC BY-NC 2.0.": "CC-BY-NC",
    "© 2031 Example Press, all rights reserved": "proprietary",
    "Renew your fishing license at the town hall.": "unknown",
    "Released under the Frobnicator Shared License.": "unknown",
    "A lecture at MIT on human rights for all is reserved for the general public.": "unknown",
    "Apache helicopters flew under the bridge.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    corpus = [
        (n, generate_prose(n) + "\nAll rights reserved." * (n % 3 == 0))
        for n in range(100, 200)
    ]
    return fit_license_model(documents(spark, [*corpus, *edge_case_rows()]))


def scan_licenses(spark, model, rows):
    docs_df = documents(spark, rows)
    return assign_document_licenses(docs_df, find_license_notices(docs_df, model))


def test_detects_license_families_in_documents(spark, model):
    rows = [
        (n, f"{generate_prose(n)}\n{notice}\n\n{generate_prose(-n)}")
        for n, notice in enumerate(NOTICES)
    ]
    result_df = scan_licenses(spark, model, rows).sort("doc_id")
    assert dict(zip(NOTICES, (row.license for row in result_df.collect()))) == NOTICES
    assert not any(
        keyword in executed_plan(result_df) for keyword in ("Python", "Arrow", "RDD")
    )


def test_prediction_is_confirmed_only_by_template_match(spark, model):
    text = "Hello.\nApache License: licensed, Version 2.\nAll rights reserved."
    docs_df = documents(spark, [(1, text)])
    notices = find_license_notices(docs_df, model).sort("paragraph_no").collect()
    assert [(row.paragraph_no, row.family, row.confirmed) for row in notices] == [
        (1, "Apache", False),
        (2, "proprietary", True),
    ]
    assert notices[1].probability > 0.9 and notices[1].template_share == 1


def test_handles_edge_case_rows(spark, model):
    dual_license_text = f"{generate_prose(1, 60_000)}\nAll rights reserved.\nLicensed under the MIT License."
    actual = scan_licenses(
        spark,
        model,
        [*edge_case_rows(), (99, dual_license_text), (99, dual_license_text)],
    ).collect()
    assert [row.families for row in actual if row.doc_id == 99] == [
        "MIT,proprietary"
    ] * 2
    edge_case_results = [row[1:] for row in actual if row.doc_id != 99]
    assert edge_case_results == [("unknown", None, "", 0, 0)] * len(edge_case_rows())


def test_model_trains_on_empty_corpus(spark):
    model = fit_license_model(documents(spark, []))
    assert scan_licenses(spark, model, []).collect() == []
    assert (
        scan_licenses(spark, model, [(1, "Licensed under the MIT License.")])
        .first()
        .license
        == "MIT"
    )
