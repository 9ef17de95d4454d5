"""License detection tests. The notices below are test data and do not license anything."""

from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import make_documents_df, words
from tests.support import collect_rows
from topcut.llm.licenses import fit_licenses, scan_licenses, build_standard_templates

# None of these notices is a training template.
UNSEEN_NOTICES = {
    "This project is distributed under the MIT licence, see the file COPYING.": "MIT",
    "# The code is licensed under the\n# Apache License, Version 2.0; enjoy": "Apache",
    "You may share it under the terms of the GNU General Public License, version 3.": "GPL",
    "The library is available under the GNU Lesser General Public License.": "LGPL",
    "Our server is released under the GNU Affero General Public License v3.": "AGPL",
    "Photos are licensed under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "All lessons are released under the CC BY-NC 4.0 licence!": "CC-BY-NC",
    "This article is licensed under CC BY 4.0 by its authors.": "CC-BY",
    "// SPDX-License-Identifier: MPL-2.0 */": "MPL",
    "Copyright 2021 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
}
UNSEEN_NON_NOTICES = [
    "He lost his license after the public hearing.",
    "Researchers at MIT released a study under embargo.",
    "The table was reserved for all of us, and we knew our rights.",
    "This work is licensed under the Imaginary Public License.",
    "Apache helicopters are in use in version 2.",
]


@pytest.fixture(scope="module")
def model():
    return fit_licenses()


def get_confirmed_families(model, texts):
    notices_per_text = model.scan(pa.array(texts)).to_pylist()
    return [
        {notice["family"] for notice in notices if notice["confirmed"]}
        for notices in notices_per_text
    ]


def test_classifies_unseen_texts(model):
    assert get_confirmed_families(model, list(UNSEEN_NOTICES)) == [
        {f} for f in UNSEEN_NOTICES.values()
    ]
    assert not any(get_confirmed_families(model, UNSEEN_NON_NOTICES))


def test_reports_all_license_families_in_a_paragraph(model):
    spdx_tags = (
        f"// SPDX-License-Identifier: {name}"
        for name in ("MPL-2.0", "GPL-3.0", "Apache-2.0")
    )
    gnu = "the GNU General Public License or the GNU Lesser General Public License"
    apache = "the Apache License, Version 2.0"
    expected = {
        f"All rights reserved. Licensed under {apache}.": "proprietary Apache",
        f"Licensed under the MIT License or {apache}.": "MIT Apache",
        f"Distributed under the terms of {gnu}.": "GPL LGPL",
        "\n".join(spdx_tags): "MPL GPL Apache",
        "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: Apache-2.0": "MIT Apache",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "MIT Apache",
        "Released under the MIT License. We also wrote about the GNU GPL.": "MIT",
    }
    assert get_confirmed_families(model, list(expected)) == [
        set(f.split()) for f in expected.values()
    ]


def test_detects_adjacent_notices(model):
    pairs = list(permutations(UNSEEN_NOTICES, 2))
    texts = [a + (" " if a[-1] in ".!" else "\n") + b for a, b in pairs]
    assert get_confirmed_families(model, texts) == [
        set(map(UNSEEN_NOTICES.get, p)) for p in pairs
    ]


def test_shared_wording_does_not_match_related_families(model):
    for family, texts in build_standard_templates().items():
        assert get_confirmed_families(model, texts) == [{family}] * len(texts)


def test_additional_notice_spans_only_its_sentence(model):
    sentences = {
        "proprietary": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    paragraph = " ".join(sentences.values())
    text = f"É😀.\n  {paragraph} "
    first, second = model.scan(pa.array(["Other.", text])).to_pylist()[1]
    assert text[first["start"] : first["end"]] == paragraph
    assert text[second["start"] : second["end"]] == sentences[second["family"]]


def test_detection_matches_substring_search_on_sample_data(model, sample):
    phrases = {
        "MIT": "MIT License",
        "Apache": "Apache License",
        "GPL": "GNU General Public",
        "CC-BY-NC": "CC BY-NC",
        "proprietary": "All rights reserved",
    }
    texts = pq.read_table(sample.folder / "documents.parquet")["text"].to_pylist()
    expected = [
        {family for family in phrases if phrases[family] in text} for text in texts
    ]
    assert any(expected) and get_confirmed_families(model, texts) == expected


def test_template_match_depends_on_word_order(model):
    assert model.template_match("MIT", "released under the mit license".split()) == 1
    assert model.template_match("MIT", "license mit the under released".split()) == 0


def test_fits_custom_license_families():
    custom_model = fit_licenses(
        {"house": ["For staff of the house only."], "open": ["Share as you like."]}
    )
    texts = ["Note: for staff of the house only!", "Nothing here."]
    assert get_confirmed_families(custom_model, texts) == [{"house"}, set()]


def test_notice_spans_for_edge_case_rows(spark, model):
    notice = "Released under the MIT License."
    long_text = " ".join(words(300_000, "long"))
    texts = [
        None,
        "",
        "\n\n",
        f"É😀.\n{notice}\nMore.\n\n{notice}",
        f"{long_text}.\n{notice}",
    ]
    rows = [*enumerate(texts), (None, notice), (None, notice)]
    documents_df = make_documents_df(spark, rows).selectExpr("*", "0 AS notices")
    scanned_df = scan_licenses(documents_df, model)
    assert scanned_df.columns == documents_df.columns
    actual = [
        [row.text[n["start"] : n["end"]] for n in row.notices]
        for row in collect_rows(scanned_df)
    ]
    assert actual == [[], [], [], [notice, notice], [notice], [notice], [notice]]
    assert collect_rows(scan_licenses(make_documents_df(spark, []), model)) == []
