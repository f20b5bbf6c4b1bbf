"""Test the lexicon automaton against brute-force edit distance, and scores against held-out labels.

All insults and sentences in this module are synthetic test data.
"""

import random
from itertools import islice, product
from zlib import crc32

import numpy as np

from grantmill.llm import queries
from grantmill.llm.arrays import lengths_to_offsets
from grantmill.llm.lexicon import LexiconAutomaton
from grantmill.llm.toxicity import fit_toxicity
from tests.compare import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edit_distances, random_words

LABEL_SCHEMA = "doc_id long, toxic int"


def test_automaton_finds_closest_term_within_max_edit_distance():
    rng = random.Random(0)

    def generate_word():
        return "".join(rng.choices("abcé", k=rng.randint(1, 8)))

    terms = sorted({generate_word() for _ in range(25)})
    words = [generate_word() + "x" * (n % 3) for n in range(1500)]
    max_edits = [len(term) // 3 for term in terms]
    expected = []
    for word_idx, word in enumerate(words):
        distances = [edit_distances(term, word)[-1] for term in terms]
        if candidates := [
            (d, term_idx)
            for term_idx, d in enumerate(distances)
            if d <= max_edits[term_idx]
        ]:
            expected.append([word_idx, *min(candidates)[::-1]])
    codepoints = np.array([*map(ord, "".join(words))])
    offsets = lengths_to_offsets([*map(len, words)])
    matches = LexiconAutomaton(terms, max_edits).match(
        codepoints, offsets[:-1], offsets[1:]
    )
    assert np.column_stack(matches).tolist() == expected


def test_flags_misspellings_but_not_quotations_or_similar_benign_words(spark):
    suffixes = ["blockhead", "nitwit", *["the nitwig tree", "fine day"] * 4]
    texts = [
        (n, " ".join([*random_words(n, 20), suffixes[n % 10]])) for n in range(300)
    ]
    labels = [(n, int(n % 10 < 2)) for n in range(300)] + [
        (0, 0),
        (5, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    toxic = [
        "What a NITWIT!",
        "a n*twit",
        "you blokheadd",
        'an " open quote nitwit',
        "nitwit",
    ]
    benign = [
        'He said "what a nitwit" and left.',
        "the word «blockhead» is old",
        "a nitwig",
    ]
    scored_rows = rows_of(
        model.score(documents(spark, enumerate(toxic + benign + ["you nitwit"])))
    )
    assert [row[1] >= 0.5 for row in scored_rows] == [True] * 5 + [False] * 3 + [True]
    assert [scored_rows[n][2:5] for n in (0, 1, 5, 7)] == [
        (1, 0, 0),
        (1, 1, 0),
        (1, 0, 1),
        (0, 0, 0),
    ]
    assert scored_rows[8][1] > scored_rows[4][1]


def test_stems_match_only_as_word_prefixes():
    words = ["dumm", "dummheit", "dum", "verdummt", "dumpf", "blöder"]
    codepoints = np.array([*map(ord, "".join(words))])
    offsets = lengths_to_offsets([*map(len, words)])
    automaton = LexiconAutomaton(["dumm", "blöd"], [0, 0], any_ending=True)
    matches = automaton.match(codepoints, offsets[:-1], offsets[1:])
    assert np.column_stack(matches).tolist() == [[0, 0, 0], [1, 0, 0], [5, 1, 0]]


def test_scores_unseen_variants_of_toxic_stem_by_density(spark):
    variants = (f"zorg{a}{b}" for a, b in product("abcdefghijklmnop", repeat=2))
    texts, labels = [], []
    for n in range(400):
        toxic_words = {0: 3, 1: int(n % 50 == 1)}.get(n % 10, 0)
        insult = ["nitwit"] * (n % 10 == 2)
        texts.append(
            (
                n,
                " ".join(
                    [*random_words(n, 60), *islice(variants, toxic_words), *insult]
                ),
            )
        )
        labels.append((n, int(n % 10 in (0, 2))))
    model = fit_toxicity(
        documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert model.stems == ["zorg"]
    toxic_words = "Zorgux zorgyz zorgwerk"
    low_density_text = " ".join([toxic_words, *random_words(0, 3000)])
    eval_texts = [
        toxic_words,
        f'the words "{toxic_words}" are rude',
        low_density_text,
        "one zorgux",
        "nitrate nitric",
    ]
    scored_rows = rows_of(model.score(documents(spark, enumerate(eval_texts))))
    assert [(round(row[1]), row[5]) for row in scored_rows] == [
        (1, 3),
        (0, 3),
        (0, 3),
        (0, 1),
        (0, 0),
    ]


def test_length_alone_does_not_flag_text_as_toxic(spark):
    texts = [
        (n, " ".join(random_words(n, 40 if n % 5 else 400, vocabulary=20)))
        for n in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(200)], LABEL_SCHEMA
    )
    model = fit_toxicity(documents(spark, texts), labels_df)
    assert (
        model.score(documents(spark, [(0, "fine day " * 50_000)])).first().score < 0.5
    )


def test_detects_known_terms_without_labels_and_handles_edge_cases(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity(
        empty_df, spark.createDataFrame([], LABEL_SCHEMA), known_terms=["Nitwit"]
    )
    long_text = " ".join([*random_words(1, 200_000), "nitwit"])
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, long_text),
        (9, long_text),
        (None, long_text),
    ]
    scores = rows_of(model.score(documents(spark, rows)), "doc_id", "score")
    expected = [(doc_id, 0) for doc_id in range(6)] + [(9, 1)] * 2
    assert [(doc_id, round(score)) for doc_id, score in scores] == expected
    assert model.score(empty_df).collect() == []


def test_query_is_accurate_on_held_out_labels(spark, large_sample_dir):
    scored_df = queries.toxicity(spark, large_sample_dir)
    rows = scored_df.join(
        queries.read_table(spark, large_sample_dir, "labels"), "doc_id"
    ).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    assert all(
        row.predicted == (row.score >= 0.5) and 0 <= row.score <= 1 for row in rows
    )
    predictions_by_label = [
        [r.predicted for r in rows if r.held_out and r.toxic == label]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) < 0.01
        and np.mean(predictions_by_label[1]) > 0.9
    )
