import math
import re
import textwrap
from dataclasses import replace
from itertools import pairwise

import pytest

from creditloom.llm.licence_templates import (
    NOTICE_FORMATS,
    LICENCE_NAMES,
    LICENCE_PASSAGES,
    TEMPLATES,
)
from creditloom.llm.licences import LicenceModel
from tests.llm.made_up_corpus import bag, make_edge_case_rows, prose, table

# Notices that are not among the training templates, mapped to their expected licence family.
NOTICES = {
    "This project is released under the MIT license.": "MIT",
    "The code is distributed under the Apache License 2.0": "Apache",
    "Licensed under the terms of the GNU General Public License version 2 or later.": "GPL",
    "This library is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "Photos are available under CC BY-NC 2.0.": "CC-BY-NC",
    "Content is available under CC BY-SA 4.0 unless otherwise noted.": "CC-BY-SA",
    "Licensed under CC BY 4.0.": "CC-BY",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© 2019 Example Press. ALL RIGHTS RESERVED.": "proprietary",
    "He lost his fishing licence under the new rules.": "unknown",
    "MIT released a study of the general public.": "unknown",
    "Licensed under the Frobnitz License, Version 2.0.": "unknown",
    "Distributed under the terms of the Eclipse Public License, v. 2.0": "unknown",
    "This manual is licensed under the GNU Free Documentation License, version 1.3.": "unknown",
    "This Source Code Form is subject to the terms of the Netscape Public License, v. 1.1": "unknown",
    "All rights reserved.\nLicensed under the MIT License.": "MIT",
    f"Copyright (c) 2009 The Authors. All rights reserved.\n\n{LICENCE_PASSAGES['BSD'][0]}:": "BSD",
    "Copyright 2011. All rights reserved. Use of this source code is governed by a BSD-style license.": "BSD",
}


@pytest.fixture(scope="module")
def model(odd_docs):
    return LicenceModel.fit(odd_docs)


def test_classifies_unseen_notices_by_family(spark, model):
    docs = table(
        spark,
        [
            (n, f"{prose(n)}\n{notice}\n\n{prose(-n)}")
            for n, notice in enumerate(NOTICES)
        ],
    )
    assert [row.licence for row in sorted(model.scan(docs).collect())] == list(
        NOTICES.values()
    )


def test_locates_line_wrapped_notices_at_end_of_long_document(spark, model):
    prefix, header = prose(1, 60_000), textwrap.indent(
        textwrap.fill(LICENCE_PASSAGES["MIT"][0], 70), "# "
    )
    (row,) = model.scan(
        table(spark, [(1, f"{prefix}\n{header}\n\nAll rights reserved.")])
    ).collect()
    header_line = prefix.count("\n") + 1
    assert row.families == ["MIT", "proprietary"]
    assert [notice.line for notice in row.notices] == [
        header_line,
        header_line + header.count("\n") + 2,
    ]
    assert [notice.similarity for notice in row.notices] == [1, 1]


def test_prediction_without_similar_template_is_not_confirmed(spark, model):
    docs = table(spark, [(1, "We argued about the GNU Affero AGPL all night.")])
    (row,) = replace(model, min_probability=0.001).scan(docs).collect()
    assert row.licence == model.scan(docs).first().licence == "unknown"
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("AGPL", False)
    ]


def test_dual_licence_reports_both_families_and_first_notice_breaks_ties(spark, model):
    texts = [
        "MIT OR Apache-2.0",
        *(
            f"SPDX-License-Identifier: {spdx_id} OR MIT"
            for spdx_id in ("Apache-2.0", "MPL-2.0")
        ),
    ]
    families = [
        row.families
        for row in sorted(model.scan(table(spark, enumerate(texts))).collect())
    ]
    assert families == [["Apache", "MIT"], ["Apache", "MIT"], ["MIT", "MPL"]]

    saturated_model = replace(
        model, weights=100 * model.weights, biases=100 * model.biases
    )
    notices = ["Released under the MIT License.", "Released under the BSD License."]
    docs = table(spark, enumerate(["\n".join(notices), "\n".join(notices[::-1])]))
    assert [row.licence for row in sorted(saturated_model.scan(docs).collect())] == [
        "MIT",
        "BSD",
    ]


@pytest.mark.parametrize(
    "left_out", [list(LICENCE_NAMES)[start::3] for start in range(3)]
)
def test_held_out_families_are_classified_as_unknown(spark, no_docs, left_out):
    model = LicenceModel.fit(
        no_docs, [template for template in TEMPLATES if template[0] not in left_out]
    )
    notices = [
        fmt.format(name)
        for family in left_out
        for name in LICENCE_NAMES[family]
        for fmt in NOTICE_FORMATS
    ]
    assert model.scan(table(spark, enumerate(notices))).filter(
        "licence = 'unknown'"
    ).count() >= 0.9 * len(notices)


def test_probabilities_and_similarities_match_reference_implementation(spark, model):
    vocabulary = {
        word.decode(): word_id
        for word_id, word in enumerate(model.ngrams.words.to_pylist())
    }
    columns = {code: column for column, code in enumerate(model.ngrams.codes.tolist())}

    def extract_features(text):
        word_ids = [
            vocabulary.get(word, 0) for word in re.findall("[a-z0-9©]+", text.lower())
        ]
        codes = {
            *word_ids,
            *(
                (first + 1) * len(vocabulary) + second
                for first, second in pairwise(word_ids)
            ),
        }
        return {columns[code] for code in codes & columns.keys()}

    texts = [notice for notice in NOTICES if "\n" not in notice]
    for text, row in zip(
        texts, sorted(model.scan(table(spark, enumerate(texts))).collect())
    ):
        logits = dict(
            zip(
                model.families,
                model.biases
                + model.weights[:, list(extract_features(text))].sum(axis=1),
            )
        )
        assert [*(notice.family for notice in row.notices), "unknown"][0] == max(
            logits, key=logits.get
        )
        for notice in row.notices:
            assert notice.probability == pytest.approx(
                1 / (1 + math.exp(logits["unknown"] - logits[notice.family]))
            )
            containment = len(
                extract_features(text) & extract_features(notice.template)
            ) / len(extract_features(notice.template))
            assert (
                notice.similarity == pytest.approx(containment, abs=1e-4)
                or not notice.confirmed
            )


def test_handles_edge_case_rows_and_empty_tables(spark, model, odd_docs, no_docs):
    assert bag(model.scan(odd_docs)) == bag(
        [(row[0], "unknown", [], []) for row in make_edge_case_rows()]
    )
    template_only_model = LicenceModel.fit(no_docs)
    assert not bag(template_only_model.scan(no_docs))
    assert (
        template_only_model.scan(table(spark, [(1, "Released under the MIT License.")]))
        .first()
        .licence
        == "MIT"
    )
