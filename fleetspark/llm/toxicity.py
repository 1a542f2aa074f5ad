"""Toxicity scoring with a weighted lexicon that can be extended from labelled documents.

A term is a word, a phrase, or a stem followed by ``*``. Texts are normalised (see ``folding``) and
all terms are matched in one pass of an Aho-Corasick automaton.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from itertools import accumulate
from statistics import median_low

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.folding import normalize_words
from fleetspark.llm.labels import sample_labelled_documents
from fleetspark.llm.texts import map_texts
from fleetspark.session import materialize

# A small English seed lexicon of insults and threats, weighted by how likely they are abusive.
SEED_TERMS = {
    term: weight
    for weight, terms in {
        1.0: "asshole*, bastard*, bitch*, cunt, cunts, dickhead*, dumbass*, fuck*, motherfuck*, "
        "scumbag*, shithead*, slut, sluts, whore, whores, go to hell, kill yourself, piece of shit",
        0.8: "cretin, cretins, dimwit*, idiot, idiots, imbecile*, jackass*, moron, morons, scum, "
        "drop dead, i hate you, nobody likes you, waste of oxygen",
        0.5: "disgusting, dumb, idiotic, jerk, loser, losers, pathetic, stupid, worthless, shut up",
        0.2: "clown, filth, fool, freak, garbage, trash, ugly, vermin",
    }.items()
    for term in terms.split(", ")
}
# Allowlist of harmless phrases. Matches inside these phrases are ignored.
ALLOWED_PHRASES = tuple(
    "april fool, circus clown, clown fish, dumb luck, dumb terminal*, freak accident*, "
    "garbage can, garbage collect*, garbage truck*, idiot proof, jerk chicken, "
    "keep it simple stupid, knee jerk, no stupid question*, not an idiot, not stupid, "
    "not worthless, pathetic fallacy, pond scum, soap scum, take out the trash, trash bag*, "
    "trash bin, trash can, trash collect*, ugly duckling*, winners and losers".split(
        ", "
    )
)

# Added to the word count so that a single match cannot give a very short text an extreme score.
LENGTH_PADDING = 50
DEFAULT_THRESHOLD = 0.06
STEM_LENGTHS = range(3, 9)
# The standard deviations by which a term's observed share of toxic documents is discounted.
WILSON_Z_SCORE = 2.0
MIN_WEIGHT = 0.3
# The maximum number of terms a toxic label is attributed to, and their minimum weight as a fraction
# of the document's highest term weight.
BLAMED_TERMS, BLAMED_SHARE = 3, 0.75
# Log-scale bins per doubling of density, used when tuning the threshold.
THRESHOLD_STEPS = 8


@dataclass(frozen=True)
class Lexicon:
    """Term weights from 0 to 1, allowlisted phrases, and the density threshold that scores 0.5."""

    weights: Mapping[str, float] = field(default_factory=SEED_TERMS.copy)
    exceptions: Sequence[str] = ALLOWED_PHRASES
    threshold: float = DEFAULT_THRESHOLD

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score in [0, 1). Null, empty and non-matching texts score 0."""
        density = map_texts(
            text, lambda raw_text: self.density(normalize_words(raw_text)), "double"
        )
        return 1 - self.threshold / (density + self.threshold)

    def density(self, words: Sequence[str]) -> float:
        """Return the total weight of matches divided by the square root of the padded word count.

        The square root keeps an isolated match in a long text from scoring high, without letting
        filler text mask sustained abuse.
        """
        total = sum(self.weights[term] for term in self.find(words))
        return total / math.sqrt(len(words) + LENGTH_PADDING)

    def find(self, words: Sequence[str]) -> list[str]:
        """Find terms in normalised words, keeping the highest-weighted match per start position."""
        text = f" {' '.join(words)} "
        best_matches, allowed_until = {}, defaultdict(int)
        for end, entries in (
            self._automaton.iter(_normalize_ambiguous_chars(text))
            if self.weights
            else ()
        ):
            for pattern, term in entries:
                start = end + 1 - len(pattern)
                if not _matches_spelling(text[start : end + 1], pattern):
                    continue
                if term is None:
                    for position in range(start, end):
                        allowed_until[position] = max(
                            allowed_until[position], text.find(" ", end)
                        )
                else:
                    match = (self.weights[term], end, term)
                    best_matches[start] = max(match, best_matches.get(start, match))
        return [
            term
            for start, (_, end, term) in best_matches.items()
            if end > allowed_until[start]
        ]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        entries = defaultdict(list)
        for phrase, term in [
            *zip(self.weights, self.weights),
            *((e, None) for e in self.exceptions),
        ]:
            pattern = (
                " "
                + " ".join(normalize_words(phrase))
                + ("" if phrase.endswith("*") else " ")
            )
            entries[_normalize_ambiguous_chars(pattern)].append((pattern, term))
        automaton = ahocorasick.Automaton()
        for key, key_entries in entries.items():
            automaton.add_word(key, key_entries)
        automaton.make_automaton()
        return automaton


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column from 0 to 1, where 0.5 or more indicates a toxic text.

    Each row is scored independently on its full text, so duplicate rows get equal scores and nulls
    in other columns have no effect. Null and empty texts score 0. An existing ``score`` column is
    replaced, and empty input gives an empty result.
    """
    return docs.withColumn("score", lexicon.score(text_col))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    seed: Lexicon = Lexicon(),
    max_labelled: int = 30_000,
    max_terms: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Lexicon:
    """Extend ``seed`` by at most ``max_terms`` terms, from at most ``max_labelled`` labelled rows.

    Words and stems that occur mostly in toxic documents are candidates. Each toxic label is
    attributed to the document's top few candidates, and a term's weight is the Wilson lower bound
    computed from its attributions and its occurrences in clean documents. This keeps ordinary words
    in a heavily duplicated toxic text from gaining weight. Seed terms that the labels contradict
    are dropped, and the threshold is tuned to minimise classification errors. Without labelled rows
    the result equals ``seed``.
    """
    sample = sample_labelled_documents(
        docs, labels, label_col, max_labelled, id_col=id_col, text_col=text_col
    )
    normalized_text = map_texts(
        "text", lambda text: " ".join(normalize_words(text)), "string"
    )
    sample = materialize(sample.select("label", normalized_text.alias("text")))

    with_distinct_words = sample.withColumn(
        "words", F.array_remove(F.array_distinct(F.split("text", " ")), "")
    )
    candidate_stats = (
        _count_terms(with_distinct_words, _words_and_stems("words"))
        .withColumn("weight", _wilson_lower_bound(F.col("toxic"), F.col("clean")))
        .filter(F.col("weight") >= MIN_WEIGHT)
        .orderBy(F.desc("weight"), "term")
        .take(max_terms)
    )
    find_top_terms = partial(
        _top_matching_terms,
        Lexicon({row.term: row.weight for row in candidate_stats}, exceptions=()),
    )
    attributions = _count_terms(
        sample.filter("label = 1"), map_texts("text", find_top_terms, "array<string>")
    )
    clean_counts = {row.term: row.clean for row in candidate_stats}
    weights = {
        row.term: _wilson_lower_bound(row.toxic, clean_counts[row.term])
        for row in attributions.collect()
    }
    weights = {term: weight for term, weight in weights.items() if weight >= MIN_WEIGHT}

    seed_matches = map_texts(
        "text", lambda text: seed.find(text.split()), "array<string>"
    )
    rejected_seeds = (
        _count_terms(sample, F.array_distinct(seed_matches))
        .filter("clean > toxic")
        .collect()
    )
    for term in seed.weights.keys() - {row.term for row in rejected_seeds}:
        weights[term] = max(seed.weights[term], weights.get(term, 0))
    lexicon = replace(seed, weights=dict(sorted(weights.items())))
    return replace(lexicon, threshold=_best_threshold(sample, lexicon))


def _words_and_stems(words_col: str) -> Column:
    def extract_stems(length: int) -> Column:
        eligible_words = F.filter(words_col, lambda word: F.length(word) >= length)
        return F.transform(
            eligible_words, lambda word: F.concat(word.substr(1, length), F.lit("*"))
        )

    return F.concat(words_col, *map(extract_stems, STEM_LENGTHS))


def _top_matching_terms(candidates: Lexicon, text: str) -> list[str]:
    """Return a normalised text's highest-weighted terms, each once per distinct word it matches."""
    matches = candidates.find(sorted(set(text.split())))
    get_weight = candidates.weights.get
    top_terms = heapq.nlargest(BLAMED_TERMS, dict.fromkeys(matches), get_weight)
    selected = {
        term
        for term in top_terms
        if get_weight(term) >= BLAMED_SHARE * get_weight(top_terms[0])
    }
    return [term for term in matches if term in selected]


def _count_terms(sample: DataFrame, terms: Column) -> DataFrame:
    """Count the occurrences of each ``term`` in ``toxic`` and in ``clean`` documents."""
    return (
        sample.select("label", F.explode_outer(terms).alias("term"))
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )


def _wilson_lower_bound[Number: (float, Column)](
    toxic: Number, clean: Number
) -> Number:
    """Return the lower bound of the Wilson score interval for the share of toxic documents."""
    count = toxic + clean
    margin = WILSON_Z_SCORE * (toxic * clean / count + WILSON_Z_SCORE**2 / 4) ** 0.5
    return (toxic + WILSON_Z_SCORE**2 / 2 - margin) / (count + WILSON_Z_SCORE**2)


def _best_threshold(sample: DataFrame, lexicon: Lexicon) -> float:
    """Return the median of the density thresholds that misclassify the fewest labelled rows."""
    density = map_texts("text", lambda text: lexicon.density(text.split()), "double")
    binned = sample.select(
        "label", F.floor(F.log2(density) * THRESHOLD_STEPS).alias("step")
    )
    # Raising the threshold past a bin changes the error count by its toxic minus its clean rows.
    error_deltas = dict(
        binned.groupBy("step").agg(F.sum(2 * F.col("label") - 1)).collect()
    )
    error_deltas.pop(None, None)
    if not error_deltas:
        return lexicon.threshold
    # Unseen texts match fewer terms than the training texts, so search lower thresholds as well.
    candidate_steps = range(
        min(error_deltas) - 2 * THRESHOLD_STEPS, max(error_deltas) + 2
    )
    errors = dict(
        zip(
            candidate_steps,
            accumulate(
                (error_deltas.get(step, 0) for step in candidate_steps), initial=0
            ),
        )
    )
    min_errors = min(errors.values())
    return 2 ** (
        median_low(s for s in candidate_steps if errors[s] == min_errors)
        / THRESHOLD_STEPS
    )


def _normalize_ambiguous_chars(text: str) -> str:
    """Replace "l" and "1" with "i" so that lookalike spellings share one lookup key."""
    return text.replace("l", "i").replace("1", "i")


def _matches_spelling(matched_text: str, pattern: str) -> bool:
    return matched_text == pattern or all(
        actual in (expected, "1") for actual, expected in zip(matched_text, pattern)
    )
