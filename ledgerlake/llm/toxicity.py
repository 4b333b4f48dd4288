"""A toxicity classifier: a string-kernel SVM that scores a sentence by its most toxic word.

Labels identify toxic sentences, not the words responsible, so training uses multiple-instance learning
(Andrews et al., 2002): every word of a clean sentence is a negative, and the words of each toxic sentence that are most
associated with the label are positives. This also applies to multi-sentence texts, so labels can be at either level,
and a toxic word has the same weight regardless of document length.

Some toxic words also have benign uses. When such a word is the only toxic word in a text, the score is capped at the
toxic rate of the sampled texts in which it was the only toxic word.
"""

import string
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    greatest,
    median,
    row_number,
    substring,
    xxhash64,
)

from ledgerlake.llm.arrays import lengths_to_offsets, reduce_segments
from ledgerlake.llm.boosted_trees import sigmoid
from ledgerlake.llm.frames import (
    binary_labels,
    sample_ids,
    stepwise,
    with_computed_columns,
)
from ledgerlake.llm.string_kernel import FLOOR, KernelMachine
from ledgerlake.llm.texts import Words, binary_array, buffers
from ledgerlake.operators.joins import join_dimension

# The fraction of a toxic word's occurrences that may be in texts labelled clean.
LABEL_NOISE = 0.02
STEM_LENGTHS = range(4, 9)
KEYWORDS_PER_TEXT = 3
MINING_ROUNDS = 3
NEGATIVES_PER_ROUND = 3000
# A word on the SVM's margin gets a score of about 0.95.
SCORE_SLOPE = 3.0
# Pseudocount of toxic texts added when computing score caps, so that one mislabelled text can't suppress a toxic word.
PRIOR_TOXIC_USES = 2

_CHUNK_BYTES = 2 << 20
_IS_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))
# Maps leetspeak digits to the letters they replace in obfuscated words.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457", b"oieast"), np.uint8)


def tokenize_normalized(texts: pa.Array) -> Words:
    """Split texts into lowercase words, stripping ASCII punctuation and merging runs of single-character words.

    Digits adjacent to a letter are decoded as leetspeak.
    """
    data, offsets = buffers(texts)
    punct_idx = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    )
    words = Words.split(
        binary_array(
            np.delete(data, punct_idx), offsets - np.searchsorted(punct_idx, offsets)
        )
    )

    is_single_char = pc.utf8_length(words.strings()).to_numpy() == 1
    text_starts = lengths_to_offsets(words.counts)
    is_boundary = np.ones(len(words.offsets), bool)
    is_boundary[1:-1] = ~(is_single_char[:-1] & is_single_char[1:])
    is_boundary[text_starts] = True
    offsets = words.offsets[is_boundary]
    return Words(
        _decode_leetspeak(words.data, offsets),
        offsets,
        np.diff(lengths_to_offsets(is_boundary)[text_starts]),
    )


def _decode_leetspeak(data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    digit_idx = np.flatnonzero(data <= ord("9"))
    word_idx = np.searchsorted(word_offsets, digit_idx, "right") - 1
    prev_idx = np.maximum(digit_idx - 1, word_offsets[word_idx])
    next_idx = np.minimum(digit_idx + 1, word_offsets[word_idx + 1] - 1)
    leet_idx = digit_idx[np.maximum(data[prev_idx], data[next_idx]) >= ord("a")]
    data = data.copy()
    data[leet_idx] = _LEETSPEAK_TABLE[data[leet_idx]]
    return data


@dataclass(frozen=True)
class ToxicityClassifier:
    """The SVM, plus per-stem score caps that apply when a text's only toxic word also has benign uses."""

    machine: KernelMachine
    ceilings: dict[str, float]

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        labels: DataFrame,
        max_toxic: int = 4000,
        max_clean: int = 12_000,
        n_landmarks: int = 1024,
        cost: float = 30.0,
    ) -> "ToxicityClassifier":
        """Train on sentences or longer `texts`, joined on `doc_id` to `labels` with a `label` of 1 or 0.

        At most `max_toxic` toxic and `max_clean` clean texts are sampled. Word counting and hard negative mining over
        all clean words run on the executors; only hard negatives and positives are collected to the driver. Null
        ids, labels and texts are skipped, conflicting labels resolve to 1, and identical texts are deduplicated.
        If there are no toxic texts, the model scores everything as clean.
        """
        labels = binary_labels(labels)
        sample = sample_ids(labels.filter("label"), max_toxic).union(
            sample_ids(labels.filter("not label"), max_clean)
        )
        labelled = (
            texts.select("doc_id", "text").dropna().join(broadcast(sample), "doc_id")
        )
        deduplicated = labelled.groupBy("doc_id", "label").agg(
            F.min("text").alias("text")
        )

        def tokenize_batch(batch: pa.Array) -> list:
            words = tokenize_normalized(batch)
            return [
                pa.ListArray.from_arrays(
                    lengths_to_offsets(words.counts), words.strings()
                )
            ]

        with stepwise(texts.sparkSession) as stage:
            bags = with_computed_columns(
                deduplicated, tokenize_batch, "words array<string>"
            ).groupBy(xxhash64("text").alias("bag"))
            bags = stage(
                bags.agg(
                    F.max("label").alias("label"),
                    first(array_distinct("words")).alias("words"),
                )
            )
            occurrences = bags.select("bag", "label", explode("words").alias("word"))
            counts = count_if("label").alias("toxic"), count_if(~col("label")).alias(
                "clean"
            )
            vocabulary = stage(occurrences.groupBy("word").agg(*counts))
            positives = _select_toxic_keywords(
                stage(_rank_candidate_words(occurrences.filter("label"), vocabulary)),
                vocabulary.count(),
            )
            svm = _train(positives, vocabulary.filter("clean > 0"), n_landmarks, cost)
            return cls(
                svm,
                _score_caps_by_stem(
                    occurrences,
                    stage(_with_margins(vocabulary, svm).filter("margin >= 0")),
                ),
            )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` for each full `text` (at least 0.5 if toxic) and its `worst_word`, if any exceeds `FLOOR`.

        Null and empty texts get the minimum score. Ties between words go to the first one. Duplicate rows are
        preserved, existing columns with the output names are overwritten, and empty input gives an empty result.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        schema = "score double, worst_word string"
        return with_computed_columns(
            documents,
            lambda texts: broadcast_model.value._judge(texts),
            schema,
            _CHUNK_BYTES,
        )

    def _judge(self, texts: pa.Array) -> tuple:
        words = tokenize_normalized(texts)
        encoded = words.strings().dictionary_encode()
        offsets = lengths_to_offsets(words.counts)
        codes = encoded.indices.to_numpy()
        margins = self.machine.margins(encoded.dictionary)[codes]
        max_margins = reduce_segments(np.maximum, margins, offsets, empty=FLOOR)
        positions = np.where(
            margins == np.repeat(max_margins, words.counts),
            np.arange(len(margins)),
            len(margins),
        )
        worst_words = words.strings().take(
            pa.array(
                reduce_segments(np.minimum, positions, offsets),
                mask=max_margins == FLOOR,
            )
        )

        toxic_idx = np.flatnonzero(margins >= 0)
        toxic_segments = codes[toxic_idx], np.searchsorted(toxic_idx, offsets)
        has_multiple_toxic = reduce_segments(
            np.minimum, *toxic_segments
        ) < reduce_segments(np.maximum, *toxic_segments)
        stems = pc.utf8_slice_codeunits(worst_words, 0, STEM_LENGTHS[0]).to_pylist()
        score_caps = np.where(
            has_multiple_toxic, 1.0, [self.ceilings.get(stem, 1.0) for stem in stems]
        )
        return np.minimum(sigmoid(SCORE_SLOPE * max_margins), score_caps), worst_words


def _rank_candidate_words(
    toxic_occurrences: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return the top words of each toxic text by `evidence`, with their 1-based rank in `place`.

    Evidence is the log-likelihood ratio between "occurs in toxic texts only" and "occurs regardless of the label".
    A word uses its stem's evidence if that is higher, which pools evidence across inflections of a rare toxic word.
    """
    toxic_rate = min(
        vocabulary.selectExpr("(sum(toxic) + 1) / (sum(toxic + clean) + 2)").first()[0]
        or 1,
        0.5,
    )
    toxic_weight = log((1 - LABEL_NOISE) / toxic_rate)
    clean_weight = log(LABEL_NOISE / (1 - toxic_rate))
    word_evidence = (
        (col("toxic") * toxic_weight + col("clean") * clean_weight)
        .cast("decimal(18, 6)")
        .alias("own")
    )
    prefixes = array_distinct(
        array(*(substring("word", 1, length) for length in STEM_LENGTHS))
    )
    word_stems = vocabulary.select(
        "word", word_evidence, explode(prefixes).alias("stem")
    )
    stems = (
        word_stems.groupBy("stem")
        .agg(F.sum("own").alias("of_stem"))
        .filter("of_stem > 0")
    )
    evidence = F.max(greatest("own", "of_stem")).cast("double").alias("evidence")
    words = (
        join_dimension(word_stems.filter("own > 0"), stems, "stem")
        .groupBy("word", "own")
        .agg(evidence)
    )

    rank = row_number().over(
        Window.partitionBy("bag").orderBy(desc("evidence"), desc("own"), "word")
    )
    return (
        join_dimension(toxic_occurrences, words, "word", "inner")
        .withColumn("place", rank)
        .filter(f"place <= {KEYWORDS_PER_TEXT}")
    )


def _select_toxic_keywords(candidates: DataFrame, vocab_size: int) -> list[str]:
    """Return the candidates whose evidence is significant given `vocab_size`, by descending document frequency.

    The threshold is lowered if there are so few labels that most toxic texts would have no positive instance.
    """
    median_evidence = (
        candidates.filter("place = 1").agg(median("evidence")).first()[0] or 0
    )
    word_counts = (
        candidates.filter(
            col("evidence") >= min(log(1 + vocab_size), median_evidence / 2)
        )
        .groupBy("word")
        .count()
        .collect()
    )
    return [
        word
        for word, _ in sorted(word_counts, key=lambda row: (-row["count"], row["word"]))
    ]


def _train(
    positives: list[str], clean_words: DataFrame, n_landmarks: int, cost: float
) -> KernelMachine:
    """Train with hard negative mining: alternately fit and add the clean words with the largest margin violations.

    The most frequent positives fill up to half of `n_landmarks`, and the hardest negatives fill the rest.
    """

    def fit(negatives: list[str]) -> KernelMachine:
        words = positives + negatives
        landmarks = (positives[: (n_landmarks + 1) // 2] + negatives)[:n_landmarks]
        return KernelMachine.fit(
            words, np.arange(len(words)) < len(positives), landmarks, cost
        )

    svm, negatives = fit([]), []
    for _ in range(MINING_ROUNDS):
        all_negatives = {*negatives, *_mine_hard_negatives(clean_words, svm)} - {
            *positives
        }
        if len(all_negatives) == len(negatives):
            break
        negative_pool = pa.array(sorted(all_negatives), pa.string())
        negatives = negative_pool.take(
            np.argsort(-svm.margins(negative_pool), kind="stable")
        ).to_pylist()
        svm = fit(negatives)
    return svm


def _with_margins(vocabulary: DataFrame, svm: KernelMachine) -> DataFrame:
    words = vocabulary.selectExpr("word as text")
    return with_computed_columns(
        words, lambda batch: [svm.margins(batch)], "margin double"
    ).toDF("word", "margin")


def _mine_hard_negatives(clean_words: DataFrame, svm: KernelMachine) -> list[str]:
    violators = _with_margins(clean_words, svm).filter(col("margin") > FLOOR)
    return [
        row["word"]
        for row in violators.orderBy(desc("margin"), "word")
        .limit(NEGATIVES_PER_ROUND)
        .collect()
    ]


def _score_caps_by_stem(
    occurrences: DataFrame, toxic_words: DataFrame
) -> dict[str, float]:
    """Return each stem's smoothed toxic rate among texts with no other toxic word.

    The result has at most one entry per clean text.
    """
    texts = join_dimension(occurrences, toxic_words, "word", "left_semi").groupBy(
        "bag", "label"
    )
    single_match_texts = texts.agg(
        F.max("word").alias("word"), count("*").alias("insults")
    ).filter("insults = 1")
    toxic_rate = (count_if("label") + PRIOR_TOXIC_USES) / (
        count("*") + PRIOR_TOXIC_USES
    )
    stems = single_match_texts.groupBy(substring("word", 1, STEM_LENGTHS[0])).agg(
        toxic_rate.alias("share")
    )
    return dict(stems.filter("share < 1").collect())
