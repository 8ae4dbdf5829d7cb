"""Near-duplicate clustering with circulant MinHash, LSH banding and exact Jaccard verification.

No step enumerates all pairs in a bucket:

1. Documents with identical shingle sets are deduplicated.
2. Each shared bucket is assigned to its best-connected member, the leader. A leader's buckets form its
   *neighbourhood*, so every candidate pair is in some neighbourhood and a set is shuffled once per leader, not per band.
3. Each neighbourhood is verified on the full sets (see `neighbourhoods`), yielding a spanning forest of similar pairs.
"""

from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.llm.frames import (
    DOC_KEY_TYPE,
    NULL_ID_RANK,
    broadcast_join_if_small,
    with_doc_key,
    deduplicate_by_doc_key,
)
from griya.llm.minhash import CirculantMinHash
from griya.llm.neighbourhoods import SimilarityVerifier
from griya.llm.tasks import ColumnBatch, map_text_batches
from griya.operators.components import compute_star_edges
from griya.runtime import Scratch, checkpointed


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters documents into the connected components of their similarity graph.

    A tile compares two blocks, each limited to roughly `block_docs` documents or `block_shingles` shingles. These
    limits bound task memory and do not affect results. Long texts are shingled without truncation.

    Null texts and texts with no words match nothing. Rows with the same id and text count as one document, rows that
    share only an id are distinct documents, and null ids sort last. Empty input produces empty output.
    """

    similarity: CirculantMinHash = CirculantMinHash()
    block_docs: int = 1024
    block_shingles: int = 250_000
    id_column: str = "doc_id"
    text_column: str = "text"

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` (the cluster's smallest id) and a `kept` flag for each row."""
        return self._classify(docs).selectExpr(
            "id AS doc_id",
            "n_shingles",
            f"IF(component.rank = {NULL_ID_RANK}, id, component.rank) AS component_id",
            "doc = component AS kept",
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each cluster, preserving the input columns."""
        duplicates = (
            self._classify(docs)
            .groupBy("doc", F.expr("doc = component AS kept"))
            .agg(F.expr("count(*) AS copies"))
            .where("NOT kept OR copies > 1")
        )
        flagged = broadcast_join_if_small(
            with_doc_key(docs, self.id_column, self.text_column), duplicates, how="left"
        )
        return deduplicate_by_doc_key(flagged.where("kept IS NOT false")).select(
            "row.*"
        )

    def _classify(self, docs: DataFrame) -> DataFrame:
        keyed_docs = with_doc_key(docs, self.id_column, self.text_column).select(
            "doc", "id", "text"
        )
        schema = f"doc {DOC_KEY_TYPE}, id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
        with Scratch(docs.sparkSession) as scratch:
            sketches = scratch.table(map_text_batches(keyed_docs, self._sketch, schema))
            unique_sets = sketches.where("n_shingles > 0").groupBy("digest")
            unique_sets = scratch.table(
                unique_sets.agg(
                    F.expr("min(doc) AS doc"), F.expr("any_value(buckets) AS buckets")
                )
            )
            star_edges, _ = compute_star_edges(
                self._links(keyed_docs, _find_bucket_leaders(unique_sets), scratch),
                "one",
                "other",
            )
            components = unique_sets.join(star_edges, F.expr("doc = high"), "left")
            components = components.selectExpr(
                "digest", "coalesce(low, doc) AS component"
            )
            nonempty_docs = sketches.where("n_shingles > 0").join(components, "digest")
            empty_docs = sketches.where("n_shingles = 0").withColumn(
                "component", F.col("doc")
            )
            return checkpointed(
                nonempty_docs.unionByName(empty_docs).select(
                    "doc", "id", "n_shingles", "component"
                )
            )

    def _sketch(self, batch: pa.RecordBatch) -> ColumnBatch:
        shingle_sets = self.similarity.shingle_sets(batch["text"])
        return {
            "doc": batch["doc"],
            "id": batch["id"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [
                blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets
            ],
            "buckets": list(self.similarity.buckets(shingle_sets)),
        }

    def _shingle(self, batch: pa.RecordBatch) -> ColumnBatch:
        shingle_sets = self.similarity.shingle_sets(batch["text"])
        return {
            "doc": batch["doc"],
            "leaders": batch["leaders"],
            "shingles": shingle_sets,
        }

    def _links(
        self, keyed_docs: DataFrame, leaders: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return edges (`one`, `other`) with the same connected components as all neighbourhoods' similar pairs."""
        candidates = broadcast_join_if_small(
            keyed_docs.drop("id"), leaders
        ).dropDuplicates(["doc"])
        schema = (
            f"doc {DOC_KEY_TYPE}, leaders array<{DOC_KEY_TYPE}>, shingles array<bigint>"
        )
        members = scratch.table(map_text_batches(candidates, self._shingle, schema))
        verifier = SimilarityVerifier(
            self.similarity, self.block_docs, self.block_shingles
        )
        return verifier.links(
            members.selectExpr("explode(leaders) AS leader", "doc", "shingles"), scratch
        )


def _find_bucket_leaders(unique_sets: DataFrame) -> DataFrame:
    """For each `doc` in a shared bucket, return the distinct `leaders` of its shared buckets.

    Hot buckets are counted map-side, before the shuffle. Both joins are on plain tables, so that adaptive query
    execution can split a hot bucket's skewed partition.
    """
    doc_buckets = unique_sets.selectExpr("doc", "explode(buckets) AS bucket")
    shared_buckets = checkpointed(
        doc_buckets.groupBy("bucket").agg(F.expr("count(*) AS size")).where("size > 1")
    )
    members = doc_buckets.join(shared_buckets, "bucket").groupBy("doc")
    members = checkpointed(
        members.agg(
            F.expr("sum(size) AS reach"), F.expr("collect_list(bucket) AS buckets")
        )
    )
    doc_buckets = members.selectExpr("doc", "reach", "explode(buckets) AS bucket")
    bucket_leaders = checkpointed(
        doc_buckets.groupBy("bucket").agg(
            F.expr("max(struct(reach, doc)).doc AS leader")
        )
    )
    return (
        doc_buckets.join(bucket_leaders, "bucket")
        .groupBy("doc")
        .agg(F.expr("collect_set(leader) AS leaders"))
    )
