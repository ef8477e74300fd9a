"""Word classes for the clause grammar: a static lexicon and insults learned from labelled data."""

import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import product
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint
from holdshort.llm import transducers as classes
from holdshort.llm.batches import Words, sizes_to_offsets, ranges, iter_slices
from holdshort.operators.joins import Lookup

# Punctuation and English, German, French and Spanish words for each class.
_WORDS_BY_CLASS = {
    classes.END: [". ! ? ; …"],
    classes.PAUSE: [
        ", ( ) – —",
        "but if when",
        "aber sondern wenn",
        "mais",
        "pero sino",
    ],
    classes.QUOTE: ['" “ ” „ « »'],
    classes.FILLER: ["all both of", "alle", "tous toute", "a toda todos"],
    classes.TARGET: ["you yourself yourselves", "toi", "usted ustedes ti"],
    classes.OBJECT: ["dich dir euch", "te vous", "os"],
    classes.ADDRESS: [
        "you're your",
        "du dein deine",
        "tu t'es ton ta tes",
        "tú eres tus",
    ],
    classes.PERSON: [
        "family children kids mother father wife husband",
        "familie kinder mutter",
        "famille enfants mère",
        "familia hijos madre",
    ],
    classes.SPEAKER: [
        "i i'll i'm i've i'd we we'll we've",
        "ich wir",
        "je j'ai nous",
        "yo",
    ],
    classes.THING: ["it it'll it's this that", "das es", "ça cela", "esto eso"],
    classes.NEGATION: [
        "no not never nobody don't won't wouldn't isn't aren't",
        "nicht nie niemals kein keine",
        "ne pas jamais",
        "nunca jamás",
    ],
    classes.REPORT: [
        "said says wrote told called shouted quoted",
        "sagte sagt schrieb nannte",
        "dit écrit traité",
        "dijo escribió llamó",
    ],
}
# Regular inflections in the same languages, as (class, stems, suffixes). Every stem takes every
# suffix, and a hyphen denotes the empty suffix.
_INFLECTION_RULES = [
    (classes.THREAT, "kill murder slaughter behead", "- s ed ing"),
    (classes.THREAT, "strangl tortur", "e es ed ing"),
    (classes.THREAT, "stab", "- s bed bing"),
    (classes.THREAT, "hurt", "- s ing"),
    (classes.THREAT, "töt ermord erschlag erwürg umbring", "e en"),
    (classes.THREAT, "tu frapp étrangl égorg", "e er erai erais erons"),
    (classes.AIMED_THREAT, "t'étrangl t'égorg", "e er erai erais erons"),
    (classes.THREAT, "mat apuñal golpe estrangul", "ar o amos aré aremos ando"),
    (classes.AIMED_THREAT, "mat apuñal golpe estrangul", "arte aros ándote"),
    (classes.INSULT, "asshole bastard cretin idiot imbecile moron scumbag", "- s 's"),
    (classes.INSULT, "arschloch arschlöcher dummkopf dummköpfe trottel", "-"),
    (classes.INSULT, "idiot vollidiot", "- en in"),
    (classes.INSULT, "abruti connard crétin idiot", "- s e es"),
    (classes.INSULT, "imbécile idiota", "- s"),
    (classes.INSULT, "cabrón cabrona cabrones gilipollas imbécil", "-"),
]
LEXICON_WORDS = {
    word: word_class
    for word_class, lines in _WORDS_BY_CLASS.items()
    for word in " ".join(lines).split()
}
LEXICON_WORDS |= {
    stem + suffix.strip("-"): word_class
    for word_class, stems, suffixes in _INFLECTION_RULES
    for stem, suffix in product(stems.split(), suffixes.split())
}

_EXPECTED_FALSE_POSITIVES = 10
_MIN_ODDS = 100
_STEM_LENGTHS = range(4, 11)
_MIN_WORD_FORMS = 3
_PRECISION_SQL = "support / (support + clean)"
_TOKEN_PATTERN = r"[\pL\pM\pN]+(?:'[\pL\pM]+)*|[^\pL\pM\pN\pZ]"


def tokenize_texts(texts: pa.Array) -> Words:
    """Split non-null texts into lowercase words and punctuation; newlines become full stops."""
    chunks = Words.of(pc.replace_substring(texts, "\n", " . "))
    normalized = pc.utf8_lower(chunks.distinct)
    for variant, canonical in (("ß", "ss"), ("’", "'"), ("\N{NO-BREAK SPACE}", " ")):
        normalized = pc.replace_substring(normalized, variant, canonical)
    tokens = Words.of(pc.replace_substring_regex(normalized, _TOKEN_PATTERN, r" \0 "))
    sizes = np.diff(tokens.offsets)[chunks.codes]
    codes = tokens.codes[ranges(tokens.offsets[chunks.codes], sizes)]
    return Words(tokens.distinct, codes, sizes_to_offsets(sizes)[chunks.offsets])


def has_stem(words: pa.Array, stems: Collection[str]) -> np.ndarray:
    """Return a boolean mask of the words that start with any of the stems."""
    matches = np.zeros(len(words), bool)
    stem_array = pa.array(stems, pa.string())
    for length in set(map(len, stems)):
        matches |= np.asarray(
            pc.is_in(pc.utf8_slice_codeunits(words, 0, length), stem_array)
        )
    return matches


class Insults(NamedTuple):
    """Insult stems, plus word classes for insults and for benign words that share those stems."""

    words: dict[str, int]
    stems: frozenset[str]

    @classmethod
    def of(cls, rows: Iterable[tuple[str, str | None, bool]]) -> "Insults":
        """Build from (word, stem, is_insult), extending each stem to its insults' common prefix."""
        words, insults_by_stem = {}, defaultdict(list)
        for word, stem, is_insult in rows:
            words[word] = classes.INSULT if is_insult else classes.WORD
            if stem and is_insult:
                insults_by_stem[stem].append(word)
        return cls(words, frozenset(map(commonprefix, insults_by_stem.values())))


def learn_insults(examples: DataFrame, min_precision: float, max_bytes: int) -> Insults:
    """Learn the words and stems that predict toxicity from (text, label) rows.

    A word's support counts its occurrences in toxic texts with distinct left and right neighbours,
    so benign words in a toxic text with a thousand near-duplicates have a support of only one or
    two. The precision, support / (support + clean texts), must reach `min_precision`, and support
    must be high enough that only a few false positives are expected across all words tested. A
    rarer word is still an insult if the forms sharing its stem pass the same test as a group.

    The lexicon is never truncated. Raises ValueError if it exceeds `max_bytes`.
    """
    bytes_by_label = dict(
        examples.groupBy("label").agg(F.sum(F.octet_length("text"))).collect()
    )
    if not (bytes_by_label.get(0) and bytes_by_label.get(1)):
        return Insults.of([])
    toxic_share = bytes_by_label[1] / (bytes_by_label[0] + bytes_by_label[1])

    word_stats = checkpoint(
        examples.mapInArrow(
            _collect_word_occurrences, "word string, before int, after int, clean long"
        )
        .groupBy("word", "before")
        .agg(F.min("after").alias("after"), F.sum("clean").alias("clean"))
        .groupBy("word")
        .agg(F.count_distinct("after").alias("support"), F.sum("clean").alias("clean"))
    )
    n_tested = word_stats.filter("support > 0").count()
    min_log_ratio = math.log(max(n_tested / _EXPECTED_FALSE_POSITIVES, _MIN_ODDS))
    test = _SignificanceTest(
        toxic_share, max(min_precision, toxic_share), min_log_ratio
    )
    word_forms = word_stats.withColumn("stem", F.explode(_candidate_stems("word")))
    stem_matches = _find_toxic_stems(word_forms, test).attach(
        word_forms, ["stem"], "word", "left_semi"
    )
    lexicon = Lookup.of(
        stem_matches.unionByName(
            word_stats.filter(test.passes), allowMissingColumns=True
        )
        .groupBy(*word_stats.columns)
        .agg(F.min("stem").alias("stem"))
        .select("word", "stem", test.leans.alias("is_insult"))
    )
    if lexicon.n_bytes > max_bytes:
        raise ValueError(
            f"Allow a lexicon of {lexicon.n_bytes} bytes, or use fewer labels."
        )
    return Insults.of(sorted(lexicon.table.collect()))


@dataclass(frozen=True)
class _SignificanceTest:
    """Likelihood-ratio test of whether `support` and `clean` counts show above-chance toxicity."""

    toxic_share: float
    min_precision: float
    least_ratio: float

    @property
    def leans(self) -> Column:
        return F.expr(_PRECISION_SQL) >= self.min_precision

    @property
    def log_ratio(self) -> Column:
        precision = F.expr(_PRECISION_SQL)
        clean_term = F.col("clean") * F.log((1 - precision) / (1 - self.toxic_share))
        return F.col("support") * F.log(precision / self.toxic_share) + F.nvl(
            clean_term, F.lit(0.0)
        )

    @property
    def passes(self) -> Column:
        return self.leans & (self.log_ratio >= self.least_ratio)


def _candidate_stems(word_column: str) -> Column:
    """Return the word's proper prefixes with lengths in `_STEM_LENGTHS`."""
    prefixes = F.array(
        *(F.substring(word_column, 1, length) for length in _STEM_LENGTHS)
    )
    return F.array_remove(prefixes, F.col(word_column))


def _find_toxic_stems(word_forms: DataFrame, test: _SignificanceTest) -> Lookup:
    """Return the stems that pass the test when each word form counts once, as toxic or clean.

    Most forms that do not pass individually must also meet the precision threshold. With enough
    labels, such forms are benign words that only share a prefix with an insult, so none are added.
    """
    toxic_form_counts = word_forms.filter(test.leans).groupBy("stem").count()
    candidates = Lookup.of(
        toxic_form_counts.filter(F.col("count") >= _MIN_WORD_FORMS).select("stem")
    )
    stem_stats = (
        candidates.attach(word_forms, ["stem"], "word", "left_semi")
        .groupBy("stem")
        .agg(
            F.count_if(test.leans).alias("support"),
            F.count_if(~test.leans).alias("clean"),
            F.count_if(test.passes).alias("n_proven"),
        )
    )
    return Lookup.of(
        stem_stats.filter(test.passes)
        .filter("support - n_proven > clean")
        .select("stem")
    )


def _collect_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's clean text count and its first occurrence's neighbours per toxic text."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            tokens = tokenize_texts(batch["text"][row_slice])
            text_indices = np.repeat(
                np.arange(row_slice.stop - row_slice.start), np.diff(tokens.offsets)
            )
            _, first_indices = np.unique(
                text_indices << 32 | tokens.codes, return_index=True
            )
            is_clean = (
                batch["label"][row_slice].to_numpy()[text_indices[first_indices]] == 0
            )

            # Token hashes, padded with a zero before and after each text.
            positions = np.arange(len(text_indices)) + text_indices + 1
            hashes = np.zeros(len(positions) + len(tokens.offsets), np.int32)
            hashes[positions] = tokens.hashes().astype(np.int32)
            occurrences = {
                "code": tokens.codes[first_indices],
                "before": pa.array(hashes[positions[first_indices] - 1], mask=is_clean),
                "after": pa.array(hashes[positions[first_indices] + 1], mask=is_clean),
                "clean": is_clean.astype(np.int64),
            }
            grouped = pa.table(occurrences).group_by(
                ["code", "before"], use_threads=False
            )
            counts = grouped.aggregate([("after", "min"), ("clean", "sum")])
            word_counts = counts.set_column(
                0, "word", tokens.distinct.take(counts["code"])
            )
            yield from word_counts.rename_columns(
                ["word", "before", "after", "clean"]
            ).to_batches()
