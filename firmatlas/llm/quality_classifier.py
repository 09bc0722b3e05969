"""Document quality classifier based on multiple-instance learning over passages.

Each document is a bag of passages. The model learns passage attention weights from document-level labels, so one
low-quality passage can determine a long document's score instead of being averaged out. Training uses a bounded sample;
inference scores every passage of every document without a shuffle.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmatlas import files
from firmatlas.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_utf8_bytes,
    with_computed_columns,
)
from firmatlas.llm.gated_attention import GatedAttention
from firmatlas.llm.passage_features import N_FEATURES, extract_passage_features
from firmatlas.operators.ranking import keep_first_per_key
from firmatlas.scratch import materialize

_SCORES_SCHEMA = pa.schema(
    {"score": pa.float64(), "passage_weights": pa.list_(pa.float64())}
)
_SAMPLE_SORT_COLUMNS = ["lot", "doc_id"]


@dataclass(frozen=True)
class QualityClassifier:
    network: GatedAttention
    passage_bytes: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_documents: int = 8_000,
        max_passages: int = 40_000,
        passage_bytes: int = 512,
        n_steps: int = 800,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> "QualityClassifier":
        """Train on the documents labelled 0 or 1 in ``labels``. Features are derived from the text only.

        Documents are sampled by id hash. The sample has at most ``max_documents`` complete documents and
        ``max_passages`` passages in total. Each passage uses about 1 KB of driver memory.

        Other label values, labels with no matching document and null ids are ignored. Duplicate ids resolve to the
        highest label and the lexicographically greatest text. If no document is labelled, every score is 0.5.
        """
        texts = docs.select(
            F.col(doc_id).alias("doc_id"), to_utf8_bytes(text).alias("body")
        )
        sampled_labels = (
            labels.select(
                F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")
            )
            .filter("doc_id IS NOT NULL AND label IN (0, 1)")
            .join(texts.select("doc_id"), "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.max("label").alias("label"), F.xxhash64("doc_id").alias("lot"))
            .orderBy(_SAMPLE_SORT_COLUMNS)
            .limit(max_documents)
        )
        sample = materialize(
            keep_first_per_key(
                texts.join(F.broadcast(sampled_labels), "doc_id"),
                ["doc_id"],
                [F.desc("body")],
            )
        )
        sample = sample.join(
            F.broadcast(_limit_to_passage_budget(sample, passage_bytes, max_passages)),
            "doc_id",
            "left_semi",
        )

        def featurize_batch(bodies: pa.Array) -> list[pa.Array]:
            features, offsets = extract_passage_features(bodies, passage_bytes)
            return [
                to_binary_array(
                    features.astype(np.float16).ravel(), offsets * N_FEATURES
                )
            ]

        features_df = with_computed_columns(
            sample,
            F.col("body"),
            lambda: featurize_batch,
            pa.schema({"features": pa.binary()}),
        )
        bags = (
            features_df.select("doc_id", "label", "features")
            .toArrow()
            .sort_by("doc_id")
        )
        data, offsets = flatten_bytes(bags["features"].combine_chunks())
        passage_features = (
            data.view(np.float16).reshape(-1, N_FEATURES).astype(np.float32)
        )
        network = GatedAttention.fit(
            passage_features,
            offsets // (2 * N_FEATURES),
            bags["label"].to_numpy(),
            n_steps,
        )
        return cls(network, passage_bytes)

    def with_scores(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``passage_weights`` (the attention weight of each passage).

        Null and empty texts are scored as one empty passage. Identical texts get identical scores.
        """
        network = self.network
        passage_bytes = self.passage_bytes

        def score_batch(bodies: pa.Array) -> list:
            features, offsets = extract_passage_features(bodies, passage_bytes)
            scores, attention_weights = network.predict(
                features.astype(np.float64), offsets
            )
            # Round because the low-order bits of a matrix product depend on the other rows in the batch.
            return [scores.round(12), np.split(attention_weights, offsets[1:-1])]

        return with_computed_columns(
            docs, to_utf8_bytes(text), lambda: score_batch, _SCORES_SCHEMA
        )

    def keep_good(
        self, docs: DataFrame, min_score: float, text: str = "text"
    ) -> DataFrame:
        """Filter to rows whose text scores at least ``min_score``, leaving their columns unchanged."""
        scored = self.with_scores(
            docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
        )
        return scored.filter(F.col("score") >= min_score).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file on any file system accessible to Spark."""
        fields = {"passage_bytes": self.passage_bytes, **vars(self.network)}
        files.write_text(spark, path, json.dumps(fields, default=np.ndarray.tolist))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        saved = json.loads(files.read_text(spark, path))
        weights = {name: np.array(values) for name, values in saved["weights"].items()}
        return cls(
            GatedAttention(
                np.array(saved["center"]), np.array(saved["scale"]), weights
            ),
            saved["passage_bytes"],
        )


def _limit_to_passage_budget(
    sample: DataFrame, passage_bytes: int, max_passages: int
) -> DataFrame:
    """Return the ids of the first sampled documents that fit within ``max_passages``.

    The unpartitioned window runs in a single task, but only receives the passage counts of the bounded sample.
    """
    passage_counts = sample.selectExpr(
        *_SAMPLE_SORT_COLUMNS,
        f"greatest(ceil(length(body) / {passage_bytes}), 1) AS n_passages",
    )
    running_total = F.sum("n_passages").over(Window.orderBy(_SAMPLE_SORT_COLUMNS))
    cumulative_counts = passage_counts.filter(
        F.col("n_passages") <= max_passages
    ).withColumn("so_far", running_total)
    return cumulative_counts.filter(F.col("so_far") <= max_passages).select("doc_id")
