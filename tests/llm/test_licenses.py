import re
import textwrap
from itertools import pairwise

import pytest

from soundmart.llm.license_templates import TEMPLATES
from soundmart.llm.licenses import find_license_matches, scan_licenses
from tests.llm.corpora import TextGenerator, documents, words_of
from tests.support.compare import to_multiset


def dice(left, right):
    left_bigrams, right_bigrams = (
        set(pairwise(words_of(text))) for text in (left, right)
    )
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_pruned_template_search_matches_brute_force(spark, threshold):
    generator = TextGenerator(7)
    templates = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    texts = []
    for words in [words_of(text) for _, text in templates] * 6:
        edited = generator.edited(
            words,
            generator.sample(range(len(words)), generator.randint(0, len(words) // 8)),
        )
        truncated = edited[generator.randint(0, len(words) // 2) :]
        texts.append(
            " ".join(
                truncated + generator.words(generator.choice([0, 0, len(words) // 2]))
            )
        )

    best_matches = [
        min((-dice(text, template), name) for name, template in templates)
        for text in texts
    ]
    expected = [
        (doc_id, name, -neg_score)
        for doc_id, (neg_score, name) in enumerate(best_matches)
        if -neg_score >= threshold
    ]
    assert 20 < len(expected) < len(texts)
    assert to_multiset(
        find_license_matches(documents(spark, texts), threshold=threshold).drop(
            "passage"
        )
    ) == to_multiset(expected)


def test_detects_notices_in_lines_sentences_and_wrapped_paragraphs(spark):
    prose = TextGenerator(8).prose(300)
    header = textwrap.indent(textwrap.fill(TEMPLATES["GPL-2.0"][1], 40), "# ")
    texts = [
        f"{prose}\nLICENCED under CC BY-NC 4.0\n{prose}",
        "Copyright 2020 Someone. All rights reserved. Released under the MIT License.",
        f"# {prose}\n#\n{header}\n#\n# {prose}",
        f"{prose} The MIT campus needs no license for all its rights.",
        None,
    ]
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    assert sorted(scan_licenses(documents(spark, texts)).collect()) == [
        (0, "CC-BY-NC-4.0", 1.0, ["CC-BY-NC-4.0"]),
        (1, all_rights_reserved, 1.0, [all_rights_reserved, "MIT"]),
        (2, "GPL-2.0", 1.0, ["GPL-2.0"]),
        (3, None, None, []),
        (4, None, None, []),
    ]


def test_detects_wrapped_notices_in_text_without_blank_lines(spark):
    # The surrounding text and the copyright holder are synthetic test data.
    prose, cases = TextGenerator(9).prose(400), []
    for name, template in [
        (name, text) for name, texts in TEMPLATES.items() for text in texts
    ]:
        header = textwrap.indent(textwrap.fill(template, 30), "# ")
        cases.append((name, f"{prose}\n# Copyright 2020 Someone\n{header}\n{prose}"))
        cases.append(
            (name, textwrap.fill(f"{prose} {template.rstrip('.:')}. {prose}", 72))
        )

    result_df = scan_licenses(documents(spark, [text for _, text in cases]))
    assert sorted(result_df.collect()) == [
        (doc_id, name, 1.0, [name]) for doc_id, (name, _) in enumerate(cases)
    ]


def test_detects_interrupted_adjacent_and_repeated_wrapped_notices(spark):
    prose = TextGenerator(10).prose(400)
    gpl, mit = (textwrap.wrap(TEMPLATES[name][-1], 40) for name in ("GPL-3.0", "MIT"))
    # The line inserted into the notice is synthetic test data.
    interrupted = [*gpl[:3], "page seven", *gpl[3:]]
    texts = [
        "\n".join([prose, *lines, prose]) for lines in (interrupted, gpl + mit, mit * 3)
    ]
    assert sorted(scan_licenses(documents(spark, texts)).collect()) == [
        (0, "GPL-3.0", dice(" ".join(interrupted), " ".join(gpl)), ["GPL-3.0"]),
        (1, "GPL-3.0", 1.0, ["GPL-3.0", "MIT"]),
        (2, "MIT", 1.0, ["MIT"]),
    ]


def test_scan_plan_has_no_python_operators_or_cross_joins(spark, capsys):
    scan_licenses(documents(spark, ["text"])).explain()
    assert not re.findall(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
