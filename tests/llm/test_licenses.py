"""Test that licenses are detected inside other text and distinguished from similar licenses."""

from collections import defaultdict

import pytest

from farmcredit.llm import jobs
from farmcredit.llm.license_templates import TEMPLATES
from farmcredit.llm.licenses import find_licenses
from farmcredit.sources.raw import raw_path
from tests.expected import collect_rows
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    make_prose,
    count_by_columns,
    with_clashing_columns,
)

SAMPLE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}
LOOKALIKES = [
    "This is not licensed under the MIT License.",
    "Licensed under the Apache License, Version 1.1.",
    "Released under the Harvest License.",
    "A tractor may be driven under the usual license, and all seats are reserved.",
]
REWORDED = "🌾 " + TEMPLATES[0].text.replace("free of charge", "free of any cost")
LONG_RUN = "\n".join(list(SAMPLE_NOTICES) * 40)


def amid_prose(template):
    comment_text = template.text.upper().replace("\n", "\n * ")
    return f"{make_prose(template.text, 80)} * {comment_text} {make_prose(template.license, 80)}"


@pytest.fixture(scope="module")
def notices_in(spark):
    texts = [
        *(template.text for template in TEMPLATES),
        *map(amid_prose, TEMPLATES),
        *LOOKALIKES,
        REWORDED,
        LONG_RUN,
    ]
    notices_by_text = defaultdict(list)
    for notice in collect_rows(
        find_licenses(
            with_clashing_columns(documents(spark, list(enumerate(texts))))
        ).sort("start")
    ):
        notices_by_text[texts[notice["doc_id"]]].append(notice)
    return notices_by_text


def test_detects_every_template_standalone_and_embedded(notices_in):
    for template in TEMPLATES:
        for text in (template.text, amid_prose(template)):
            assert count_by_columns(notices_in[text], "license", "similarity") == {
                (template.license, 1): 1
            }


def test_reports_wording_differences(notices_in):
    (notice,) = notices_in[REWORDED]
    assert (notice["license"], notice["missing_words"], notice["added_words"]) == (
        "MIT",
        ["charge"],
        ["any", "cost"],
    )
    assert (notice["start"], notice["end"]) == (2, len(REWORDED) - 1) and notice[
        "saved_bytes"
    ] > 200


@pytest.mark.parametrize("text", LOOKALIKES)
def test_no_false_positives_on_lookalikes(notices_in, text):
    assert notices_in[text] == []


def test_detects_each_consecutive_notice_once(notices_in):
    assert [notice["license"] for notice in notices_in[LONG_RUN]] == list(
        SAMPLE_NOTICES.values()
    ) * 40


def test_returns_one_result_per_edge_case_row(spark, tmp_path):
    text_with_notices = (
        make_prose(0, 50_000) + " Released under the MIT License. All rights reserved."
    )
    documents(
        spark, [*make_edge_case_rows(), *[(None, text_with_notices)] * 2]
    ).write.parquet(raw_path(tmp_path, "documents"))
    results = collect_rows(jobs.scan_licenses(spark, str(tmp_path)))
    assert count_by_columns(results, "n_notices", "category") == {
        (0, None): len(make_edge_case_rows()),
        (2, "reserved"): 2,
    }
    assert collect_rows(find_licenses(documents(spark, []))) == []


def test_job_matches_substring_search(spark, medium_dir):
    docs_df = jobs.read_documents(spark, medium_dir)
    results = collect_rows(
        jobs.scan_licenses(spark, medium_dir).join(docs_df, "doc_id", "full")
    )
    assert {row["licenses"] for row in results} >= set(SAMPLE_NOTICES.values())
    for row in results:
        text = " ".join(row["text"].split())
        assert row["licenses"] == ",".join(
            sorted(name for notice, name in SAMPLE_NOTICES.items() if notice in text)
        )
