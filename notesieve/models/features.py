"""Feature extraction for contexts: TF-IDF weights, embeddings, and one-hot encoded terms and template types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    Normalizer,
    OneHotEncoder,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notesieve.functions.text import words
from notesieve.models.interfaces import Encoder
from notesieve.operators.partitioning import lookup_join, with_row_number
from notesieve.sources.scratch import materialize

# Each feature set is the embedding followed by a one-hot block for each of these columns.
FEATURE_SETS = {
    "embedding": (),
    "embedding_term": ("term",),
    "embedding_template": ("template_type",),
    "embedding_term_template": ("term", "template_type"),
}
_BLOCKS = ["term", "template_type"]

# The maximum MLlib vector size, so CountVectorizer keeps the full vocabulary.
_MAX_VOCAB_SIZE = 2**31 - 1


def with_words(contexts: DataFrame) -> DataFrame:
    """Replace ``text`` with its lower-cased ``words``."""
    return contexts.withColumn(
        "words", words(F.lower(F.coalesce("text", F.lit(""))))
    ).drop("text")


def nominal_metadata(n_values: int) -> dict:
    """Build MLlib column metadata declaring the number of categories, including any absent from the data."""
    return {"ml_attr": {"type": "nominal", "num_vals": n_values}}


def tfidf_features(examples: DataFrame) -> DataFrame:
    """Compute ``tf``, ``df`` and ``weight`` = tf * ln((N + 1) / (df + 1)) for every word in each distinct example."""
    tokenized = materialize(with_words(examples.select("example_id", "text")))
    occurrences = tokenized.select("example_id", F.explode("words").alias("word"))
    term_freqs = occurrences.groupBy("example_id", "word").agg(
        F.count("*").cast("int").alias("tf")
    )
    distinct_example_words = tokenized.select(
        F.explode(F.array_distinct("words")).alias("word")
    )
    doc_freqs = materialize(
        distinct_example_words.groupBy("word").agg(F.count("*").alias("df"))
    )
    weight = F.col("tf") * F.log((tokenized.count() + 1) / (F.col("df") + 1))
    return lookup_join(term_freqs, doc_freqs, "word").select(
        "example_id", "word", "tf", "df", weight.alias("weight")
    )


def fit_tfidf(train_examples: DataFrame) -> PipelineModel:
    """Fit a pipeline that converts ``words`` to L2-normalized TF-IDF ``features`` over the full vocabulary."""
    stages = [
        CountVectorizer(
            inputCol="words", outputCol="_counts", vocabSize=_MAX_VOCAB_SIZE
        ),
        IDF(inputCol="_counts", outputCol="_weights"),
        Normalizer(inputCol="_weights", outputCol="features"),
    ]
    return Pipeline(stages=stages).fit(train_examples)


def encoder_vectors(contexts: DataFrame, encoder: Encoder) -> DataFrame:
    """Replace ``text`` with its embedding, stored as an MLlib vector in ``features``."""
    return (
        encoder.encode(contexts)
        .withColumn("features", array_to_vector("features"))
        .drop("n_tokens")
    )


@dataclass(frozen=True)
class FeatureBlocks:
    """Encoded examples with category indices for their term and template type."""

    examples: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def index(cls, encoded: DataFrame, is_training: Column) -> FeatureBlocks:
        """Index the training examples' categories in code-point order. Null or unseen values get a null index."""
        examples = materialize(encoded.withColumn("term", F.trim(F.lower("term"))))
        categories = (
            examples.filter(is_training)
            .unpivot([], _BLOCKS, "block", "value")
            .dropna()
            .distinct()
        )
        numbered = with_row_number(categories, ["block", "value"], "number")
        block_stats = (
            numbered.groupBy("block").agg(F.min("number"), F.count("*")).collect()
        )
        offsets, sizes = (
            {block: 0 for block in _BLOCKS} | {row.block: row[i] for row in block_stats}
            for i in (1, 2)
        )
        for block in _BLOCKS:
            category_index = (F.col("number") - offsets[block]).alias(
                _index_column_name(block)
            )
            index_lookup = numbered.filter(F.col("block") == block).select(
                F.col("value").alias(block), category_index
            )
            examples = lookup_join(examples, index_lookup, block, "left")
        return cls(examples, sizes)

    def vectors(self, feature_set: str) -> DataFrame:
        """Return the examples with ``feature_set`` assembled into an MLlib vector in ``features``."""
        examples = self.examples.withColumn(
            "_embedding", array_to_vector("features")
        ).drop("features")
        input_columns = ["_embedding"]
        for block in FEATURE_SETS[feature_set]:
            if size := self.sizes[block]:
                # Map null and unseen values to an extra last category, which OneHotEncoder drops.
                category = F.coalesce(_index_column_name(block), F.lit(size)).alias(
                    "_category", metadata=nominal_metadata(size + 1)
                )
                examples = examples.select("*", category)
                encoder = OneHotEncoder(inputCol="_category", outputCol=f"_{block}")
                examples = encoder.fit(examples).transform(examples).drop("_category")
                input_columns.append(f"_{block}")
        return (
            VectorAssembler(inputCols=input_columns, outputCol="features")
            .transform(examples)
            .drop(*input_columns)
        )

    def sparse_rows(self) -> DataFrame:
        """Return one row per example and feature set, with the vector's length and its non-zero entries."""
        nonzero_indices = F.array_compact(
            F.transform("features", lambda value, i: F.when(value != 0, i))
        )
        examples = self.examples.withColumn("_places", nonzero_indices)
        vectors = F.array(
            *(self._sparse(name, blocks) for name, blocks in FEATURE_SETS.items())
        )
        return examples.select("example_id", F.inline(vectors))

    def _sparse(self, feature_set: str, blocks: Sequence[str]) -> Column:
        offsets = list(
            accumulate(
                (self.sizes[block] for block in blocks), initial=F.size("features")
            )
        )
        one_hot_indices = F.array(
            *(
                offset + F.col(_index_column_name(block))
                for offset, block in zip(offsets, blocks)
            )
        )
        indices = F.concat(
            "_places", F.array_compact(one_hot_indices.cast("array<int>"))
        )
        return F.struct(
            F.lit(feature_set).alias("feature_set"),
            offsets[-1].alias("n_features"),
            indices.alias("nonzero_indices"),
            F.transform(
                indices, lambda i: F.coalesce(F.get("features", i), F.lit(1.0))
            ).alias("nonzero_values"),
        )


def _index_column_name(block: str) -> str:
    return f"_{block}_place"
