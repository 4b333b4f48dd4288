"""Identify a text's language by selecting the character model with the lowest cross-entropy."""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    expr,
    lit,
    median,
    percentile,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from ledgerlake.llm.arrays import reduce_segments
from ledgerlake.llm.frames import (
    map_batches,
    stepwise,
    valid_text,
    with_computed_columns,
)
from ledgerlake.llm.kneser_ney import MAX_ORDER, CharacterModel, extract_char_ngrams
from ledgerlake.llm.texts import chunk_slices

UNDETERMINED = "und"
# One in this many labelled texts is held out to calibrate scores and the rejection threshold.
CALIBRATION_STRIDE = 10
# Length in symbols at which sampling noise affects cross-entropy about as much as topic and style do.
NOISY_LENGTH = 100
SHARPNESS_GRID = (0.125, 0.25, 0.5, 1.0, 2.0)

_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one character model per language, calibrated on held-out texts.

    `usual_bits` is each language's median cross-entropy, `max_excess` is the margin allowed above it for a long text,
    and `sharpness` is the inverse temperature of the softmax that converts cross-entropy gaps to probabilities.
    """

    order: int
    models: dict[str, CharacterModel]
    usual_bits: dict[str, float] = field(default_factory=dict)
    max_excess: float = np.inf
    sharpness: float = 1.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = 4,
        false_rejection_rate: float = 0.001,
        min_excess: float = 1.5,
        max_documents: int = 1_000_000,
        max_grams: int = 4_000_000,
    ) -> "LanguageIdentifier":
        """Train on the full `text` of rows labelled with `lang`, skipping rows where either is null.

        N-grams are counted on the executors. Languages with more than `max_documents` rows are hash-sampled down to
        about that many. The sample is reduced further if it has over `max_grams` distinct n-grams, which bounds the
        data collected and broadcast; n-grams within the sample are never pruned.

        The rejection threshold is calibrated to `false_rejection_rate` on held-out texts, but is at least `min_excess`
        bits per symbol above the language's median. Rejection is disabled for languages without held-out texts.
        """
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
        labelled = documents.select(col("lang").cast("string"), valid_text()).filter(
            "lang is not null"
        )
        doc_counts = dict(labelled.groupBy("lang").count().collect())
        labelled = labelled.withColumn(
            "held_out", pmod(xxhash64("text"), lit(CALIBRATION_STRIDE)) == 0
        )

        with stepwise(documents.sparkSession) as stage:
            while True:
                sample = labelled.filter(
                    _text_hash_fraction() * _lookup_by_language(doc_counts)
                    < max_documents
                )
                ngram_counts = stage(_count_ngrams(sample, order))
                if ngram_counts.count() <= max_grams:
                    break
                max_documents = min(max_documents, max(doc_counts.values())) / 4
            counts_table = ngram_counts.toArrow()
            identifier = cls(
                order, _fit_character_models(counts_table, "n_outside_held_out", order)
            )
            held_out = sample.filter(
                col("held_out") & col("lang").isin(list(identifier.models))
            )
            identifier = identifier._calibrated(
                stage(identifier._trials(held_out)), false_rejection_rate, min_excess
            )
        return replace(
            identifier, models=_fit_character_models(counts_table, "n", order)
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred`, its probability `score`, its `cross_entropy` in bits per symbol, and a `rejected` flag.

        Predictions use the full `text` and no other column. A text is rejected if even the best model fits poorly;
        `lang_pred` still holds that language. Ties are broken by language name in code point order. Null texts, texts
        without letters, and all texts if no model was trained are labelled `und` with score 0 and rejected. Duplicate
        rows are preserved, existing output columns are overwritten, and empty input returns an empty DataFrame.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        schema = (
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        return with_computed_columns(
            documents,
            lambda texts: broadcast_model.value._decide(texts),
            schema,
            _CHUNK_BYTES,
        )

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a (texts, languages) matrix of cross-entropies in bits per symbol, and each text's symbol count."""
        ngrams, offsets = extract_char_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        bits = np.empty((len(texts), len(self.models)))
        for column, model in enumerate(self.models.values()):
            bits[:, column] = reduce_segments(
                np.add, model.bits(unique_ngrams).take(codes), offsets
            )
        return bits / np.maximum(np.diff(offsets), 1)[:, None], np.diff(offsets)

    def _decide(self, texts: pa.Array) -> tuple:
        if not self.models:
            return tuple(
                [value] * len(texts) for value in (UNDETERMINED, 0.0, None, True)
            )
        entropies, lengths = self.cross_entropies(texts)
        best_index = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        scores = 1 / np.exp(
            -self.sharpness * _scaled_entropy_gaps(entropies, lengths)
        ).sum(axis=1)
        median_bits = np.array(
            [self.usual_bits.get(language, np.inf) for language in self.models]
        )
        within_threshold = min_entropy <= median_bits[
            best_index
        ] + self.max_excess * _noise_scale(lengths)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        labels = pa.array([*self.models, UNDETERMINED]).take(
            np.where(has_letter, best_index, len(self.models))
        )
        return (
            labels,
            scores * has_letter,
            pa.array(min_entropy, mask=~has_letter),
            ~(within_threshold & has_letter),
        )

    def _trials(self, held_out: DataFrame) -> DataFrame:
        """Score held-out texts: true-language cross-entropy (`bits`), noise scale (`spread`) and loss per sharpness."""
        broadcast_model = held_out.sparkSession.sparkContext.broadcast(self)
        languages = pa.array(list(self.models), pa.string())

        def evaluate_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
            for rows in (
                batch[chunk] for chunk in chunk_slices(batch["text"], _CHUNK_BYTES)
            ):
                entropies, lengths = broadcast_model.value.cross_entropies(rows["text"])
                label_indices = (
                    np.arange(len(rows)),
                    pc.index_in(rows["lang"], languages).to_numpy(),
                )
                neg_logits = np.multiply.outer(
                    _scaled_entropy_gaps(entropies, lengths), SHARPNESS_GRID
                )
                losses = (
                    1
                    - np.exp(-neg_logits[label_indices])
                    / np.exp(-neg_logits).sum(axis=1)
                ) ** 2
                yield rows["lang"], lengths, entropies[label_indices], _noise_scale(
                    lengths
                ), list(losses)

        schema = "lang string, length bigint, bits double, spread double, losses array<double>"
        return map_batches(
            held_out.select("lang", "text"), evaluate_batch, schema
        ).filter("length > 0")

    def _calibrated(
        self, metrics: DataFrame, false_rejection_rate: float, min_excess: float
    ) -> "LanguageIdentifier":
        """Calibrate on held-out metrics. Values are rounded first to keep the exact percentile's state small."""
        median_bits = dict(
            metrics.groupBy("lang").agg(median(F.round("bits", 2))).collect()
        )
        if not median_bits:
            return self
        excess = F.round(
            (col("bits") - _lookup_by_language(median_bits)) / col("spread"), 2
        )
        loss_sums = [
            F.sum(col("losses")[i].cast("decimal(10, 9)"))
            for i in range(len(SHARPNESS_GRID))
        ]
        threshold, *losses = metrics.agg(
            percentile(excess, 1 - false_rejection_rate), *loss_sums
        ).first()
        sharpness = SHARPNESS_GRID[losses.index(min(losses))]
        return replace(
            self,
            usual_bits=median_bits,
            max_excess=max(threshold, min_excess),
            sharpness=sharpness,
        )


def _scaled_entropy_gaps(entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each language's cross-entropy gap to the best one, scaled by the square root of the text length."""
    return (entropies - entropies.min(axis=1, keepdims=True)) * np.sqrt(lengths)[
        :, None
    ]


def _noise_scale(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(1 + NOISY_LENGTH / np.maximum(lengths, 1))


def _lookup_by_language(values: dict[str, float]) -> Column:
    lookup_map = create_map(*(lit(part) for entry in values.items() for part in entry))
    return lookup_map.cast("map<string, double>")[col("lang")]


def _text_hash_fraction() -> Column:
    """Hash `text` to a deterministic value between 0 and 1."""
    return (shiftrightunsigned(xxhash64("text"), 12) + 0.5) / 2**52


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    """Count occurrences of each `gram` per `lang`. Batches are pre-aggregated map-side, so no text is shuffled."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        groups = (
            pa.table(batch)
            .append_column("row", [np.arange(len(batch))])
            .group_by(["lang", "held_out"])
        )
        for group in groups.aggregate([("row", "list")]).to_pylist():
            texts = batch["text"].take(group["row_list"])
            chunk_counts = [
                pc.value_counts(extract_char_ngrams(texts[chunk], order)[0])
                for chunk in chunk_slices(texts, _CHUNK_BYTES)
            ]
            sums = (
                pa.Table.from_struct_array(pa.concat_arrays(chunk_counts))
                .group_by("values")
                .aggregate([("counts", "sum")])
            )
            labels = (
                pa.repeat(group[name], len(sums)) for name in ("lang", "held_out")
            )
            yield *labels, sums["values"].to_numpy().view(np.int64), sums[
                "counts_sum"
            ].to_numpy()

    counts = map_batches(
        sample, count_batch, "lang string, held_out boolean, gram bigint, n bigint"
    )
    return counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n"),
        F.sum(expr("if(held_out, 0, n)")).alias("n_outside_held_out"),
    )


def _fit_character_models(
    counts: pa.Table, count_col: str, order: int
) -> dict[str, CharacterModel]:
    counts = counts.filter(pc.field(count_col) > 0)
    models = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        language_counts = counts.filter(pc.field("lang") == language)
        ngrams = language_counts["gram"].to_numpy().view(np.uint64)
        models[language] = CharacterModel.estimate(
            ngrams, language_counts[count_col].to_numpy(), order
        )
    return models
