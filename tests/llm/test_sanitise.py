"""Test entity and term masking against a pure-Python reference implementation. All personal data is synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import create_map, lit

from deedhouse.llm import sanitise as sanitise_module
from deedhouse.llm.personal_data import EntityKind
from deedhouse.llm.queries import personal_data_spans
from deedhouse.llm.sanitise import sanitise
from tests.llm import corpus
from tests.llm.corpus import Document

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM_PATTERN = r"[^\W_]+"


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn % 10 == 0
    if kind == "ip":
        return all(float(part) <= 255 for part in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def plain_entities(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_spans(texts, threshold=0.9):
    def generalise(term):
        return term[:3] + "*" if len(term) > 3 else None

    def extract_term_forms(text):
        terms = {word.lower() for word in re.findall(TERM_PATTERN, text or "")}
        return terms | set(map(generalise, terms)) - {None}

    entities = {text: plain_entities(text) for text in set(texts)}
    entity_texts = defaultdict(set)
    for text, entity_spans in entities.items():
        for kind, start, end in entity_spans:
            entity_texts[kind, re.sub("[ ()-]", "", text[start:end].lower())].add(text)
    forms = {text: extract_term_forms(text) for text in entities}
    entity_keys = {
        text: [key for key in entity_texts if text in entity_texts[key]]
        for text in entities
    }
    doc_counts = Counter(
        key for text in texts for key in [*entity_keys[text], *forms[text]]
    )
    joint_counts = Counter(
        pair for text in texts for pair in product(entity_keys[text], forms[text])
    )

    def discloses(entity_key, form):
        information = math.log(len(texts) / doc_counts[entity_key])
        pmi = information + math.log(joint_counts[entity_key, form] / doc_counts[form])
        return pmi > 1e-9 and pmi >= threshold * information - 1e-9

    spans = {}
    for text, entity_spans in entities.items():
        unsafe = {
            form
            for form in forms[text]
            if any(discloses(key, form) for key in entity_keys[text])
        }
        spans[text] = [(*span, f"<{span[0].upper()}>") for span in entity_spans]
        for word in re.finditer(TERM_PATTERN, text or ""):
            if word[0].lower() in unsafe and not any(
                a <= word.start() and word.end() <= b for _, a, b in entity_spans
            ):
                generalised = generalise(word[0].lower())
                spans[text].append(
                    (
                        "term",
                        *word.span(),
                        "" if generalised in unsafe else generalised or "",
                    )
                )
        spans[text].sort(key=lambda span: span[1])
    return [spans[text] for text in texts]


def run(spark, texts, **options):
    rows = sanitise(
        corpus.make_documents_df(spark, [Document(*row) for row in enumerate(texts)]),
        **options,
    ).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def test_entities_match_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(1)
    parts = [
        *"@@..-+ (_\n\U0001f3e0é",
        "a",
        "b.c",
        "0",
        "12",
        "255",
        "256",
        "1.2",
        "0001",
        "4111 1111",
        "+1 (555) 010",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(6_000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "1.2.3.4@x.y",
        "+4222222222222",
        "4111-1111-1111-1111",
    ]
    expected = list(map(plain_entities, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == set(PATTERNS)
    rows = run(spark, texts, max_disclosure=2)
    assert [[span[:3] for span in row.spans] for row in rows] == expected
    assert [row.text for row in rows[-3:]] == ["<EMAIL><IP>", "<PHONE><CARD>", "<CARD>"]


def test_disclosing_term_is_generalised_or_removed_in_texts_containing_its_entity(
    spark,
):
    texts = [
        f"{prefix} Marwick of Zzyzx, at mw@example.org."
        for prefix in ("Ask", "\U0001f3e0 Call", "See")
    ]
    texts += [
        "Ask at the market of a town",
        "Call or see",
        f"Quibble at ida@example.org{' of a' * 9} Rarity",
    ]
    texts += ["of at"] * 20
    assert [row.text for row in run(spark, texts)] == [
        *[
            f"{prefix} mar* of , at <EMAIL>."
            for prefix in ("Ask", "\U0001f3e0 Call", "See")
        ],
        *texts[3:5],
        f" at <EMAIL>{' of a' * 9} ",
        *texts[6:],
    ]


def test_masks_surname_far_from_only_email_mention(spark):
    body = " of a market" * 50
    letter = f"Dear Marwick,{body} mw@example.org"
    others = [f"Dear all,{body}"] * 20
    assert [row.text for row in run(spark, [letter, letter, *others])] == [
        f"Dear mar*,{body} <EMAIL>"
    ] * 2 + others


def test_masks_term_that_cooccurs_once_with_recurring_entity(spark):
    gap = " of a" * 20
    texts = [
        f"Rarity{gap} ida@example.org",
        f"Quibblesworth{gap} ida@example.org",
        *["of a"] * 20,
    ]
    assert [row.text for row in run(spark, texts)[:2]] == [f"{gap} <EMAIL>"] * 2
    assert [row.text.split()[0] for row in run(spark, texts, min_texts=2)[:2]] == [
        "Rarity",
        "Quibblesworth",
    ]


def test_supports_custom_entity_kinds_and_hierarchy(spark):
    texts = ["scarlet pox, treated with zorbitol", "zorbitol cured his scarlet pox"]
    texts += ["aspirin cured his head, treated with care"] * 9
    hierarchy = create_map(*map(lit, ["zorbitol", "medicine", "aspirin", "medicine"]))
    rows = run(
        spark,
        texts,
        kinds=[EntityKind("illness", "scarlet pox", "pox")],
        generalise=lambda term: hierarchy[term],
    )
    assert [row.text for row in rows[:2]] == [
        "<ILLNESS>, treated with medicine",
        "medicine cured his <ILLNESS>",
    ]


@pytest.mark.parametrize("threshold", [0.4, 1.0])
def test_disclosure_matches_reference(spark, threshold):
    rng = random.Random(2)
    people = [
        (f"p{i}@example.org 10.0.0.{i % 7}", corpus.generate_text(rng, 4).split())
        for i in range(25)
    ]
    texts = [corpus.generate_text(rng, 12) for _ in range(150)]
    for address, terms in rng.choices(people, k=90):
        texts.append(
            " ".join(
                [
                    corpus.generate_text(rng, 5),
                    *rng.sample(terms, 3),
                    rng.choice([address, address.upper()]),
                ]
            )
        )
    texts += rng.choices(texts, k=40)
    expected = reference_spans(texts, threshold)
    assert sum(span[0] == "term" for spans in expected for span in spans) > 10
    assert [
        list(map(tuple, row.spans))
        for row in run(spark, texts, max_disclosure=threshold)
    ] == expected


def test_locates_and_replaces_terms_throughout_long_text(spark):
    rng = random.Random(3)
    filler = ["of", "a", "\U0001f3e0", "é\n", "\U00010428\U00010429"]
    long_text = " ".join(
        rng.choices(
            [*filler, "Quibblesworth", "ida@example.org"], [9] * 5 + [9, 1], k=20_000
        )
    )
    texts = [long_text, *[" ".join(filler) + " quiet"] * 20]
    [spans, *_], [row, *_] = reference_spans(texts), run(spark, texts)
    assert list(map(tuple, row.spans)) == spans
    assert row.text == long_text.replace("Quibblesworth", "qui*").replace(
        "ida@example.org", "<EMAIL>"
    )


def test_text_with_many_entities_avoids_entity_term_cross_product(spark, monkeypatch):
    def spy_cooccurrences(*args):
        cooccurrences_df = original_fn(*args)
        row_counts.append(cooccurrences_df.count())
        return cooccurrences_df

    row_counts = []
    original_fn = sanitise_module._meetings
    monkeypatch.setattr(sanitise_module, "_meetings", spy_cooccurrences)
    contacts = [
        f"hobby{i}{' of a' * 12} p{i}@example.org{' of a' * 12}" for i in range(100)
    ]
    texts = [*contacts, "\n".join(contacts), *["of a hobby"] * 50]
    expected = reference_spans(texts)
    assert [span[0] for span in expected[100]] == ["term", "email"] * 100
    assert [list(map(tuple, row.spans)) for row in run(spark, texts)] == expected
    assert row_counts[0] < 20 * len(contacts)


def test_masks_single_cooccurrence_when_min_texts_is_one(spark):
    texts = [f"ida@example.org{' of a' * 12} Rarity", *["of a"] * 20]
    assert run(spark, texts, min_texts=1)[0].text == f"<EMAIL>{' of a' * 12} "


def test_handles_edge_case_rows_and_pathological_regex_inputs(spark):
    pathological_cases = {
        "a" * 300_000 + " @": None,
        "1" * 300_000: None,
        "1 " * 100_000: None,
        "x@" + "y." * 100_000 + "z": "<EMAIL>",
        " ".join(f"n{i}@example.org" for i in range(20_000)): " ".join(
            ["<EMAIL>"] * 20_000
        ),
    }
    unchanged = corpus.make_edge_case_documents()
    documents = unchanged + [
        Document(None, text) for text in [*pathological_cases, "to a@b.c", "to a@b.c"]
    ]
    result_df = sanitise(
        corpus.with_conflicting_columns(corpus.make_documents_df(spark, documents))
    )
    rows = result_df.collect()
    masked = [after or before for before, after in pathological_cases.items()] + [
        "to <EMAIL>"
    ] * 2
    assert Counter(row[:5] for row in rows) == Counter(
        unchanged + [Document(None, text) for text in masked]
    )
    corpus.assert_columns_preserved(result_df, rows, "spans")
    assert sanitise(corpus.make_documents_df(spark, [])).collect() == []


def test_report_counts_and_lists_spans(spark, sample_dir):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)

    documents = corpus.read_documents(sample_dir)
    expected = []
    for document, spans in zip(
        documents, reference_spans([document.text for document in documents])
    ):
        digest = hashlib.sha256(
            format_spans(span for span in spans if span[0] != "term").encode()
        ).hexdigest()
        counts = Counter(span[0] for span in spans)
        expected.append(
            (
                document.doc_id,
                *[counts[kind] for kind in PATTERNS],
                digest,
                format_spans(spans),
            )
        )
    result_df = personal_data_spans(spark, sample_dir)
    assert sorted(result_df.collect()) == sorted(expected)
    corpus.assert_jvm_only_plan(result_df)
