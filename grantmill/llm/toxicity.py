"""Score documents for toxicity with a learnt lexicon that is robust to misspellings.

The lexicon contains abusive words learnt from labelled documents. A Levenshtein automaton
(``lexicon``) matches them within one or two edits, unless the variant is a known word from clean
documents. In inflected languages each word form is too rare to estimate a weight for, so the
lexicon also contains stems. High-confidence terms count regardless of text length. Stems and
low-confidence terms occur by chance in any long text, so they contribute only through density.

Each hit is weighted by its context: down inside quotation marks or after a reporting verb, and up
near a second-person pronoun. A logistic regression converts a document's hits into a probability.
It is fitted on out-of-fold lexicon weights, so that overfitted terms do not make it overconfident.

Scoring is a single pass over the texts with no shuffle.
"""

import math
import re
import sys
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
    zip_with,
)

from grantmill.llm.arrays import gram_hashes, lengths_to_offsets
from grantmill.llm.lexicon import LexiconAutomaton
from grantmill.llm.runtime import Workspace, select_texts_with_id, map_slices
from grantmill.llm.words import CASE_AND_PUNCTUATION_FOLD_TABLE, TokenizedTexts

QUOTATION_MARKS = '"“”„«»'
# Characters that replace a letter inside an obfuscated word.
MASK_CHARACTERS = "*@$!"
# Second-person pronouns and reporting verbs in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you",
    "your",
    "yourself",
    "dich",
    "dein",
    "toi",
    "vous",
    "tú",
    "usted",
)
REPORTING_VERBS = (
    "said",
    "wrote",
    "called",
    "quoted",
    "sagte",
    "nannte",
    "disait",
    "dijo",
    "llamó",
)

CONTEXT_WORDS = 8
QUOTED_FACTOR = 0.2
REPORTED_FACTOR = 0.5
ADDRESSED_FACTOR = 1.5
FACTOR_PER_EDIT = 0.8

_FOLDS = 5
_WORD = re.compile(rf"\w+(?:[{re.escape(MASK_CHARACTERS)}]\w+)*")
# Priors: the expected number of abusive words, and the fraction of their uses that are toxic.
_EXPECTED_TERMS, _TERM_PRECISION = 100, 0.9
# Expected toxicity odds ratio for a document that contains a form of an abusive stem.
_STEM_ODDS = 16
_SHORTEST_STEM, _LONGEST_STEM = 3, 10
# A term is high-confidence if it has at least this weight whichever fold is held out.
_CONFIDENT_WEIGHT = 0.5
# Intercept, then coefficients for high-confidence hits, their densest window, text length, and the
# density of other hits. With these defaults, a text is toxic if it has one high-confidence hit, or
# three other hits in a hundred words.
_DEFAULT_COEFFICIENTS = (-3.0, 6.0, 0.0, 0.0, 3.0)
_LENGTH_FEATURE_INDEX = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the coefficients that convert its hits into a probability.

    ``weights`` has one row per word, and ``stem_weights`` one per stem. The last column is learnt
    from all examples, and each of the others with one fold held out. ``typo_factors`` scale a hit
    once per edit.
    """

    words: list[str]
    edits: list[int]
    weights: np.ndarray
    typo_factors: np.ndarray
    stems: list[str]
    stem_weights: np.ndarray
    coefficients: Sequence[float] = _DEFAULT_COEFFICIENTS

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, score (0 to 1), n_hits, n_misspelled, n_quoted and n_stem_hits per row.

        The score depends only on the text. Null or empty texts have no hits, duplicate rows are
        each scored, and rows without an id are dropped.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch):
            features, counts = model_bc.value.features(
                batch["text"], np.full(len(batch), _FOLDS)
            )
            return [
                batch["doc_id"],
                _sigmoid(features @ model_bc.value.coefficients),
                *counts,
            ]

        hits_ddl = "n_hits long, n_misspelled long, n_quoted long, n_stem_hits long"
        return map_slices(
            select_texts_with_id(docs),
            score_batch,
            f"doc_id long, score double, {hits_ddl}",
        )

    def features(
        self, texts: pa.Array, folds: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the feature matrix and hit counts, using the weight column of each text's fold."""
        tokens = _TokenizedTexts(texts)
        positions, term_ids, distances = self.automaton.match(
            tokens.code_points, tokens.starts, tokens.ends
        )
        cue_positions = [
            positions[np.isin(term_ids, cue_ids)] for cue_ids in self._cues
        ]
        rows = tokens.rows_of(positions)
        scores = (
            self.weights[term_ids, folds[rows]]
            * self.typo_factors[term_ids] ** distances
        )
        is_hit = scores > 0
        is_confident = self.weights[term_ids[is_hit]].min(axis=1) >= _CONFIDENT_WEIGHT
        positions, rows, distances, scores = (
            positions[is_hit],
            rows[is_hit],
            distances[is_hit],
            scores[is_hit],
        )

        scores *= tokens.context_factors(rows, positions, *cue_positions)
        low_confidence_sums = np.bincount(rows, scores * ~is_confident, len(texts))
        scores = scores * is_confident
        start, end = tokens.windows(rows, positions)
        prefix_sums = np.append(0, np.cumsum(scores))
        max_window_sums = np.zeros(len(texts))
        window_sums = (
            prefix_sums[positions.searchsorted(end)]
            - prefix_sums[positions.searchsorted(start)]
        )
        np.maximum.at(max_window_sums, rows, window_sums)

        stem_positions, stem_ids, _ = self._stem_automaton.match(
            tokens.code_points, tokens.starts, tokens.ends
        )
        stem_rows = tokens.rows_of(stem_positions)
        scaled_lengths = np.diff(tokens.offsets) / 100
        stem_factors = tokens.context_factors(stem_rows, stem_positions, *cue_positions)
        stem_scores = self.stem_weights[stem_ids, folds[stem_rows]] * stem_factors
        density = (
            low_confidence_sums + np.bincount(stem_rows, stem_scores, len(texts))
        ) / (1 + scaled_lengths)

        raw_features = (
            np.bincount(rows, scores, len(texts)),
            max_window_sums,
            scaled_lengths,
            density**2,
        )
        rows_by_hit_type = (
            rows,
            rows[distances > 0],
            rows[tokens.quoted(rows, positions)],
            stem_rows,
        )
        return (
            np.column_stack([np.ones(len(texts)), *np.log1p(raw_features)]),
            [
                np.bincount(hit_rows, minlength=len(texts))
                for hit_rows in rows_by_hit_type
            ],
        )

    @cached_property
    def automaton(self) -> LexiconAutomaton:
        """The lexicon's Levenshtein automaton, built once per worker process."""
        return LexiconAutomaton(self.words, self.edits)

    @cached_property
    def _stem_automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(self.stems, [0] * len(self.stems), any_ending=True)

    @cached_property
    def _cues(self) -> list[np.ndarray]:
        return [
            np.flatnonzero([w in cues for w in self.words])
            for cues in (SECOND_PERSON_WORDS, REPORTING_VERBS)
        ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_examples: int = 50_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a model on ``labels`` (doc_id, toxic), seeded with single words known to be abusive.

    Uses at most ``max_examples`` labelled documents, sampled by a hash of their id. The lexicon
    is limited to ``max_terms`` learnt terms, as many stems, and ten times as many benign
    confusable words. Null labels are ignored, and an id with several labels is toxic if any of
    them is. If there are no toxic examples, only ``known_terms`` are used.
    """
    texts = select_texts_with_id(docs)
    doc_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) = 1 AS toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    with Workspace(docs.sparkSession) as workspace:
        sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
        sample = workspace.save(
            _deduplicate_examples(texts.join(broadcast(sampled_labels), "doc_id"))
        )
        examples = texts.join(broadcast(sample), "doc_id")
        n_toxic, n_total = sample.agg(count_if("toxic"), count("*")).first()
        vocabulary = workspace.save(_count_document_frequencies(examples))
        toxic_rate = (n_toxic + 1) / (n_total + 2)
        log_prior = math.log(_EXPECTED_TERMS / (_EXPECTED_TERMS + vocabulary.count()))
        stems, low_precision_stems = _learn_stem_weights(
            vocabulary, toxic_rate, log_prior, max_terms
        )
        learnt_terms = _learn_term_weights(vocabulary, toxic_rate, log_prior, max_terms)
        terms = {
            term: weights
            for term, weights in learnt_terms.items()
            if not term.startswith(low_precision_stems)
        }
        terms |= {term.lower(): [1.0] * (_FOLDS + 1) for term in known_terms}
        model = _build_lexicon_model(
            terms,
            stems,
            _find_confusable_words(vocabulary, list(terms), 10 * max_terms),
        )
        return (
            replace(model, coefficients=_fit_coefficients(model, examples))
            if n_toxic
            else model
        )


class _TokenizedTexts:
    """Lowercased texts stored as a single array of code points, with word boundaries."""

    def __init__(self, texts: pa.Array):
        lowercased = [f"{text.lower()}\n" for text in _decode_texts(texts)]
        self.code_points = np.frombuffer(
            "".join(lowercased).encode("utf-32-le"), np.uint32
        )
        char_classes = _build_character_classes().take(self.code_points)
        in_word = char_classes == ord("w")
        in_word[1:-1] |= (char_classes[1:-1] == ord("*")) & in_word[:-2] & in_word[2:]
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        text_starts = lengths_to_offsets([len(text) for text in lowercased])
        self.offsets = np.searchsorted(self.starts, text_starts)
        self._marks = np.flatnonzero(char_classes == ord('"'))
        self._mark_offsets = np.searchsorted(self._marks, text_starts)

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def windows(
        self, rows: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each word's context window, clipped to its text."""
        return (
            np.maximum(positions - CONTEXT_WORDS, self.offsets[rows]),
            np.minimum(positions + CONTEXT_WORDS + 1, self.offsets[rows + 1]),
        )

    def context_factors(
        self,
        rows: np.ndarray,
        positions: np.ndarray,
        pronoun_positions: np.ndarray,
        verb_positions: np.ndarray,
    ) -> np.ndarray:
        """Return each word's multiplier for quotes, second-person pronouns and reporting verbs."""
        (start, end), is_quoted = self.windows(rows, positions), self.quoted(
            rows, positions
        )
        is_reported = verb_positions.searchsorted(start) < verb_positions.searchsorted(
            positions
        )
        is_addressed = pronoun_positions.searchsorted(
            start
        ) < pronoun_positions.searchsorted(end)
        factors = np.select(
            [is_quoted, is_addressed], [QUOTED_FACTOR, ADDRESSED_FACTOR], 1.0
        )
        return np.where(is_reported, factors * REPORTED_FACTOR, factors)

    def quoted(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return whether each word is inside a quote that opens and closes within its window."""
        closing_idx = np.searchsorted(self._marks, self.starts[positions])
        is_quoted = (closing_idx - self._mark_offsets[rows]) % 2 == 1
        is_quoted &= closing_idx < self._mark_offsets[rows + 1]
        quote_bounds = self._marks[
            np.stack([closing_idx[is_quoted] - 1, closing_idx[is_quoted]])
        ]
        distances = np.abs(
            np.searchsorted(self.starts, quote_bounds) - positions[is_quoted]
        )
        is_quoted[is_quoted] = (distances <= CONTEXT_WORDS).all(axis=0)
        return is_quoted


@cache
def _build_character_classes() -> np.ndarray:
    all_characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    char_classes = np.where(np.strings.isalnum(all_characters), ord("w"), 0).astype(
        np.uint8
    )
    for char_class, characters in (
        ("w", "_"),
        ("*", MASK_CHARACTERS),
        ('"', QUOTATION_MARKS),
    ):
        char_classes[[ord(character) for character in characters]] = ord(char_class)
    return char_classes


def _decode_texts(texts: pa.Array) -> list[str]:
    contents = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    return [content.decode(errors="replace") for content in contents]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _allowed_edits(term: str) -> int:
    return (len(term) >= 5) + (len(term) >= 9)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return (doc_id, toxic, fold), keeping one example per label and MinHash value.

    Otherwise a few duplicates of a toxic text would make all of its rare words look abusive.
    """

    def compute_minhashes(batch):
        tokens = TokenizedTexts(batch["text"], CASE_AND_PUNCTUATION_FOLD_TABLE)
        word_hashes = np.split(tokens.hashes(), tokens.offsets[1:-1])
        ngram_hashes = (
            gram_hashes(hashes, min(3, len(hashes))).view(np.int64)
            for hashes in word_hashes
        )
        return [
            batch["doc_id"],
            batch["toxic"],
            [hashes.min(initial=sys.maxsize) for hashes in ngram_hashes],
        ]

    return (
        map_slices(
            examples, compute_minhashes, "doc_id long, toxic boolean, family long"
        )
        .groupBy("family", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "toxic", pmod(xxhash64("family"), _FOLDS).alias("fold"))
    )


def _by_fold(sql_template: str) -> Column:
    """Build an array of the expression for each held-out ``{fold}``, then for the full data."""
    return array(*(expr(sql_template.format(fold=fold)) for fold in range(_FOLDS + 1)))


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each ``word``, per held-out fold."""

    def extract_distinct_words(batch):
        words = [
            list(set(_WORD.findall(text.lower())))
            for text in _decode_texts(batch["text"])
        ]
        return [batch["toxic"], batch["fold"], words]

    tokenized = map_slices(
        examples, extract_distinct_words, "label boolean, fold int, words array<string>"
    )
    return (
        tokenized.select("label", "fold", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            _by_fold("count_if(label AND fold != {fold})").alias("toxic"),
            _by_fold("count_if(NOT label AND fold != {fold})").alias("clean"),
        )
    )


def _with_log_likelihood_ratio(
    counts: DataFrame, precision: float, toxic_rate: float
) -> DataFrame:
    """Add the per-fold log-likelihood ratio of toxicity at ``precision`` versus the base rate."""
    toxic_llr = math.log(precision / toxic_rate)
    clean_llr = math.log((1 - precision) / (1 - toxic_rate))
    ratios = zip_with(
        "toxic",
        "clean",
        lambda n_toxic, n_clean: n_toxic * toxic_llr + n_clean * clean_llr,
    )
    return counts.withColumn("evidence", ratios)


def _select_top_words(
    scored: DataFrame, log_prior: float, limit: int
) -> list[tuple[Row, np.ndarray]]:
    """Return the top-scoring words with their per-fold margin of P(abusive) over P(benign)."""
    llr = col("evidence")[_FOLDS]
    sort_keys = llr.desc(), length("word").desc(), "word"
    return [
        (row, np.maximum(0, 2 * _sigmoid(np.array(row.evidence) + log_prior) - 1))
        for row in scored.filter(llr + log_prior > 0).orderBy(*sort_keys).take(limit)
    ]


def _learn_term_weights(
    vocabulary: DataFrame, toxic_rate: float, log_prior: float, limit: int
) -> dict[str, np.ndarray]:
    """Return per-fold weights: the confidence that a word is abusive, discounted for clean uses."""
    scored = _with_log_likelihood_ratio(vocabulary, _TERM_PRECISION, toxic_rate)
    term_weights = {}
    for row, confidence in _select_top_words(scored, log_prior, limit):
        precision = np.divide(row.toxic, np.maximum(1, np.add(row.toxic, row.clean)))
        term_weights[row.word] = confidence * precision**4
    return term_weights


def _learn_stem_weights(
    vocabulary: DataFrame, toxic_rate: float, log_prior: float, limit: int
) -> tuple[dict[str, np.ndarray], tuple[str, ...]]:
    """Return per-fold weights of the stems that predict toxicity, and their low-precision subset.

    A stem must stay predictive without its most frequent form and with any one fold held out, so
    that a single insult or document cannot flag every word that shares the stem. If one stem is a
    prefix of another, the higher-scoring one is kept.
    """
    stem_lengths = sequence(
        lit(_SHORTEST_STEM), least(length("word"), lit(_LONGEST_STEM))
    )
    stem_counts = (
        vocabulary.filter(length("word") >= _SHORTEST_STEM)
        .withColumn("size", explode(stem_lengths))
        .groupBy(left("word", "size").alias("word"))
        .agg(
            _by_fold("sum(toxic[{fold}]) - max(toxic[{fold}])").alias("toxic"),
            _by_fold("sum(clean[{fold}])").alias("clean"),
        )
    )
    odds = _STEM_ODDS * toxic_rate / (1 - toxic_rate)
    scored = _with_log_likelihood_ratio(stem_counts, odds / (1 + odds), toxic_rate)
    stem_weights = {}
    low_precision_stems = []
    for row, confidence in _select_top_words(
        scored.filter(array_min("evidence") > 0), log_prior, limit
    ):
        if not any(
            row.word.startswith(stem) or stem.startswith(row.word)
            for stem in stem_weights
        ):
            stem_weights[row.word] = confidence
            if row.toxic[_FOLDS] < _TERM_PRECISION * (
                row.toxic[_FOLDS] + row.clean[_FOLDS]
            ):
                low_precision_stems.append(row.word)
    return stem_weights, tuple(low_precision_stems)


def _find_confusable_words(
    vocabulary: DataFrame, terms: list[str], limit: int
) -> dict[str, str]:
    """Map the most frequent clean words that fuzzy-match a term to the term they match."""
    automaton = LexiconAutomaton(terms, [_allowed_edits(term) for term in terms])
    automaton_bc = vocabulary.sparkSession.sparkContext.broadcast(automaton)

    def match_words(batch):
        tokens = _TokenizedTexts(batch["word"])
        positions, term_ids, distances = automaton_bc.value.match(
            tokens.code_points, tokens.starts, tokens.ends
        )
        rows = tokens.rows_of(positions[distances > 0])
        return [*batch.take(rows).columns, term_ids[distances > 0]]

    clean_words = vocabulary.select("word", col("clean")[_FOLDS].alias("clean")).filter(
        "clean > 0"
    )
    matches = map_slices(
        clean_words, match_words, "word string, clean long, term int", column="word"
    )
    return {
        row.word: terms[row.term]
        for row in matches.orderBy(desc("clean"), "word").take(limit)
    }


def _build_lexicon_model(
    terms: dict[str, Sequence[float]],
    stems: dict[str, np.ndarray],
    confusable_words: dict[str, str],
) -> ToxicityModel:
    """Build the model, discounting a term's fuzzy matches by its number of confusable words."""
    benign_words = sorted(
        {*confusable_words, *SECOND_PERSON_WORDS, *REPORTING_VERBS} - terms.keys()
    )
    confusable_counts = Counter(confusable_words.values())
    words = [*terms, *benign_words]
    return ToxicityModel(
        words,
        edits=[_allowed_edits(word) if word in terms else 0 for word in words],
        weights=np.array([terms.get(word, np.zeros(_FOLDS + 1)) for word in words]),
        typo_factors=FACTOR_PER_EDIT
        / np.sqrt([1 + confusable_counts[word] for word in words]),
        stems=list(stems),
        stem_weights=np.reshape(list(stems.values()), (-1, _FOLDS + 1)),
    )


def _fit_coefficients(model: ToxicityModel, examples: DataFrame) -> list[float]:
    """Fit the coefficients on the examples. The length coefficient is never allowed above zero."""
    model_bc = examples.sparkSession.sparkContext.broadcast(model)

    def extract_features(batch):
        features, _ = model_bc.value.features(batch["text"], batch["fold"].to_numpy())
        return [batch["toxic"], features.tolist()]

    features_df = map_slices(
        examples, extract_features, "toxic double, features array<double>"
    )
    zero_row = 0.0, np.zeros(len(_DEFAULT_COEFFICIENTS))
    labels, features = map(
        np.array, zip(zero_row, *sorted(features_df.collect()), strict=True)
    )
    if _fit_logistic_regression(features, labels)[_LENGTH_FEATURE_INDEX] > 0:
        features[:, _LENGTH_FEATURE_INDEX] = 0
    return _fit_logistic_regression(features, labels)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit by Newton's method, with weak L2 regularization towards the default coefficients."""
    defaults = np.array(_DEFAULT_COEFFICIENTS)
    reg_param = 0.2
    coefficients = np.zeros_like(defaults)
    for _ in range(50):
        probabilities = _sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + reg_param * (
            coefficients - defaults
        )
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        coefficients -= np.linalg.solve(
            hessian + reg_param * np.eye(len(defaults)), gradient
        )
    return coefficients.tolist()
