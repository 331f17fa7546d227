"""Tests that LSH banding finds every license match that a sliding-window scan finds."""

import math
import random
import re
from pathlib import Path

import pyarrow as pa
import pytest

from loanatlas.llm import plans
from loanatlas.llm.license_notices import CONTINUATION_MARKER, NOTICES
from loanatlas.llm.licenses import STRETCH, LicenseScanner, bands_needed, scan_licenses
from loanatlas.llm.shingles import Words
from tests.llm.support import (
    assert_preserves_extra_columns,
    make_corpus_df,
    make_edge_case_documents,
    get_query_plan,
    generate_text,
    write_corpus,
)
from tests.support import collect_by_key

SCANNER = LicenseScanner(NOTICES, containment=0.8, miss_probability=1e-6)
LONG_NOTICES = tuple(notice for notice in NOTICES if len(notice[1].split()) > 12)
# Location of full license texts on Debian-based systems, and the license ID of each file.
SYSTEM_TEXTS = Path("/usr/share/common-licenses")
FULL_TEXTS = {
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
    **{name: name for name in "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 LGPL-2.1".split()},
    **{"MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0"},
    **{"Artistic": "Artistic-1.0", "BSD": "BSD-3-Clause"},
}


def tokenize(text):
    return re.findall(r"[^\W_]+", text.lower())


def brute_force(tokenized_texts):
    bigram_sets = [set(zip(words, words[1:])) for words in tokenized_texts]
    for template_index, (_, notice) in enumerate(NOTICES):
        notice_bigrams = list(zip(tokenize(notice), tokenize(notice)[1:]))
        window_size, notice_bigrams = math.ceil(STRETCH * len(notice_bigrams)), set(
            notice_bigrams
        )
        for row_index, words in enumerate(tokenized_texts):
            if bigram_sets[row_index].isdisjoint(notice_bigrams):
                continue
            hits = [
                (pos, bigram)
                for pos, bigram in enumerate(zip(words, words[1:]))
                if bigram in notice_bigrams
            ]
            for start, _ in hits:
                window_hits = [
                    (pos, bigram)
                    for pos, bigram in hits
                    if start <= pos < start + window_size
                ]
                overlap = len({bigram for _, bigram in window_hits})
                if 5 * overlap >= 4 * len(notice_bigrams):
                    yield row_index, start, window_hits[-1][
                        0
                    ] + 2, template_index, overlap


def detect_licenses(text):
    return [match["license"] for match in SCANNER.scan(pa.array([text]))[0].as_py()]


def test_corrupted_notices_match_brute_force_at_every_offset():
    rng, texts = random.Random(1), []
    for n in range(600):
        # Deliberately corrupt each notice by deleting, duplicating and replacing words.
        notice = tokenize(rng.choice(LONG_NOTICES * 12 + NOTICES)[1])
        edits = (
            rng.choices([[w], [], [w, w], ["x"]], [40, 1, 1, 1])[0] for w in notice
        )
        corrupted = [word for edit in edits for word in edit] * rng.choice([1, 1, 2])
        texts.append(
            tokenize(generate_text(n, n % 300))
            + corrupted
            + tokenize(generate_text(-n, n % 7 * 40))
        )
    expected = set(brute_force(texts))
    assert 300 < len({match[0] for match in expected}) < 600
    assert SCANNER.matches(Words.of(pa.array(map(" ".join, texts)))) == expected


def test_distinguishes_similar_notices():
    for name, notice in NOTICES:
        notice_text = notice.replace(
            CONTINUATION_MARKER, "SPDX-License-Identifier: ISC"
        ).upper()
        expected = ["ISC", name] if notice.startswith(CONTINUATION_MARKER) else [name]
        assert (
            detect_licenses(
                f"{generate_text(1, 30)}\n{notice_text}\n{generate_text(2, 30)}"
            )
            == expected
        ), notice


def test_reports_notices_in_order_and_ignores_incidental_mentions():
    text = "© “All rights reserved.” Parts are under CC BY‑NC 4.0 or under the MIT License."
    assert detect_licenses(text) == [
        "LicenseRef-All-Rights-Reserved",
        "CC-BY-NC-4.0",
        "MIT",
    ]
    assert (
        detect_licenses(
            "At MIT, a license to drive under the bridge reserved all rights."
        )
        == []
    )


@pytest.mark.parametrize(
    "text, names",
    [
        ("SPDX-License-Identifier: LGPL-2.0", "LGPL-2.0"),
        ("SPDX-License-Identifier: MIT OR GPL-3.0", "MIT GPL-3.0"),
        (
            "SPDX-License-Identifier: (GPL-2.0-or-later OR MIT) AND ISC",
            "GPL-2.0 MIT ISC",
        ),
        ("SPDX-License-Identifier: LGPL-9.9", "LGPL"),
        ("licensed under CC BY-NC 3.0", "CC-BY-NC-3.0"),
        ("licensed under CC BY-NC-SA", "CC-BY-NC-SA"),
        ("under the GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
        ("under the GNU General Public License, version 2.5", "GPL"),
        ("under the terms of the GNU General Public License v3.0", "GPL-3.0"),
        ("She studied at Harvard and MIT or ISC.", ""),
    ],
)
def test_parses_license_names_versions_and_spdx_expressions(text, names):
    assert (
        detect_licenses(f"{generate_text(1, 9)} {text}\n{generate_text(2, 9)}")
        == names.split()
    )


@pytest.mark.skipif(
    not SYSTEM_TEXTS.is_dir(), reason="This system keeps no license texts."
)
def test_identifies_full_license_texts(spark, tmp_path):
    filenames = [name for name in FULL_TEXTS if (SYSTEM_TEXTS / name).exists()]
    corpus_dir = write_corpus(
        tmp_path, list(enumerate((SYSTEM_TEXTS / n).read_text() for n in filenames))
    )
    licenses_by_id = collect_by_key(plans.license_report(spark, corpus_dir), "licenses")
    ignored_licenses = {"LicenseRef-All-Rights-Reserved"}
    for doc_id, name in enumerate(filenames):
        # Only the GFDL-1.3 text also allows republishing "under CC-BY-SA".
        expected = {FULL_TEXTS[name], *["CC-BY-SA"] * (name == "GFDL-1.3")}
        assert set(licenses_by_id[doc_id].split(",")) - ignored_licenses == expected


def test_band_count_is_minimal_for_miss_probability():
    num_bands = bands_needed(0.2, 1e-6)
    assert (1 - 0.2**2) ** num_bands <= 1e-6 < (1 - 0.2**2) ** (num_bands - 1)


def test_handles_edge_cases_custom_templates_and_empty_input(spark):
    rows = [
        *make_edge_case_documents(),
        (1, f"{generate_text(1, 50_000)} For made-up use only"),
    ]
    scanned_df = scan_licenses(
        make_corpus_df(spark, rows), [("Own", "for made up use only")]
    )
    actual = [row[:] for row in scanned_df.select("doc_id", "licenses").collect()]
    assert len(actual) == len(rows)
    assert [row for row in actual if row[1] != []] == [
        (1, [("Own", 1.0, 50_000, 50_005)])
    ]
    assert_preserves_extra_columns(scanned_df)
    assert (
        scan_licenses(make_corpus_df(spark, [])).collect() == [] == detect_licenses("")
    )


def test_scans_sample_corpus_without_shuffle(
    spark, small_sample, sample_documents, capsys
):
    license_phrases = {
        "Apache-2.0": "under the apache license version 2 0",
        "CC-BY-NC-4.0": "under cc by nc 4 0",
        "GPL-3.0": "under the gnu general public license version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    expected = {
        doc_id: ",".join(
            name
            for name, phrase in license_phrases.items()
            if phrase in " ".join(tokenize(text))
        )
        for doc_id, text in sample_documents
    }
    report_df = plans.license_report(spark, small_sample)
    assert any(expected.values()) and collect_by_key(report_df, "licenses") == expected
    assert "Exchange" not in get_query_plan(report_df, capsys)
