"""Heuristic quality filters, run as a short-circuit cascade and ordered by profiling a sample to minimize cost."""

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from griya.llm.frames import (
    bounded_sample,
    quoted_col,
    with_doc_key,
    with_struct_fields,
)
from griya.llm.statistics import Statistics
from griya.llm.tasks import ColumnBatch, map_batches, make_text_udf, slice_text_batches
from griya.llm.texts import TextBatch


class QualityRule(NamedTuple):
    """A named filter. `rejects` returns a mask of the documents to drop, computing only the statistics it reads."""

    name: str
    rejects: Callable[[Statistics], np.ndarray]


MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# These rules need no word lists, so they apply to any language with space-separated words.
DEFAULT_RULES = (
    QualityRule("too_few_words", lambda s: s.n_words < MIN_WORDS),
    QualityRule(
        "repeated_phrases",
        lambda s: 100 * s.n_repeat_words > MAX_REPEAT_PERCENT * s.n_words,
    ),
    QualityRule("repeated_lines", lambda s: 100 * s.n_dup_line_words > 30 * s.n_words),
    QualityRule("stuttering", lambda s: 100 * s.n_stutters > 30 * s.n_words),
    QualityRule("one_word_dominates", lambda s: 100 * s.n_top_word > 30 * s.n_words),
    QualityRule(
        "odd_word_length",
        lambda s: (s.word_chars < 2 * s.n_words) | (s.word_chars > 15 * s.n_words),
    ),
    QualityRule("many_symbols", lambda s: 100 * s.n_symbols > 25 * s.n_words),
    QualityRule("few_letters", lambda s: 100 * s.n_letters < 60 * s.word_chars),
    QualityRule("mostly_capitals", lambda s: 100 * s.n_capitals > 50 * s.n_letters),
)


class RuleStep(NamedTuple):
    """A cascade step: a rule, its CPU `seconds` per document, and the fraction of remaining documents it `rejects`."""

    rule: QualityRule
    seconds: float
    rejects: float


@dataclass(frozen=True)
class Cascade:
    """Rules in execution order, and the names of the `Statistics` to `report` for every document."""

    steps: Sequence[RuleStep]
    report: Sequence[str] = ()

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        rules: Sequence[QualityRule] = DEFAULT_RULES,
        *,
        report: Sequence[str] = (),
        sample_rows: int = 1000,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "Cascade":
        """Profile every rule on up to `sample_rows` documents and order the rules by rejection rate per unit cost.

        The sample affects only the rule order, never which documents are kept. Reported statistics are always
        computed, so they do not count towards a rule's cost. Empty input preserves the given order.
        """
        sample_df = bounded_sample(
            with_doc_key(docs, id_column, text_column).select("doc", "text"),
            sample_rows,
            "doc",
        )
        profile_fn = partial(_profile_rules, rules, report)
        profiles = map_batches(
            sample_df,
            profile_fn,
            "seconds array<double>, verdicts array<array<boolean>>",
        ).collect()
        outcome_counts = Counter(
            tuple(outcome) for row in profiles for outcome in row.verdicts
        )
        seconds_per_doc = sum(
            (np.array(row.seconds) for row in profiles), np.zeros(len(rules))
        ) / max(outcome_counts.total(), 1)
        return cls(
            order_rules(rules, seconds_per_doc.tolist(), outcome_counts), tuple(report)
        )

    def apply(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the reported statistics and the `kept` and `rejected_by` columns, without a shuffle.

        Each rule runs only on documents that passed the earlier rules. `kept` is independent of rule order, while
        `rejected_by` names the first rule in this plan that rejects the document. Rows are evaluated independently
        on their full text, so duplicates get the same result and ids may be null. Null text is treated as empty,
        which the default rules reject. Existing columns with the same names are replaced, and empty input produces
        empty output.
        """
        fields = [
            *(f"{name}: bigint" for name in self.report),
            "kept: boolean",
            "rejected_by: string",
        ]
        evaluate_udf = make_text_udf(
            docs.sparkSession, self._judge, f"struct<{', '.join(fields)}>"
        )
        return with_struct_fields(
            docs, evaluate_udf(quoted_col(text_column).cast("string"))
        )

    def _judge(self, texts: TextBatch) -> pa.StructArray:
        stats = Statistics(texts)
        reported_stats = [getattr(stats, name) for name in self.report]
        reasons = np.full(len(texts), None, object)
        remaining_indices = np.arange(len(texts))
        for step in self.steps:
            rejected = step.rule.rejects(stats)
            reasons[remaining_indices[rejected]] = step.rule.name
            if rejected.all():
                break
            if rejected.any():
                remaining_indices, stats = remaining_indices[~rejected], stats.subset(
                    ~rejected
                )
        rejected_by = pa.array(reasons, pa.string())
        return pa.StructArray.from_arrays(
            [*reported_stats, rejected_by.is_null(), rejected_by],
            [*self.report, "kept", "rejected_by"],
        )


def order_rules(
    rules: Sequence[QualityRule],
    seconds_per_doc: Sequence[float],
    outcome_counts: Counter,
) -> tuple[RuleStep, ...]:
    """Order rules greedily by rejections per CPU second among the remaining sampled documents.

    `outcome_counts` maps each tuple of per-rule rejection flags to its document count, so a rule that is
    redundant with earlier ones moves to the end.
    """
    steps, pending = [], list(range(len(rules)))
    while pending:
        num_remaining = max(outcome_counts.total(), 1)
        rejection_rates = {
            index: sum(n for outcome, n in outcome_counts.items() if outcome[index])
            / num_remaining
            for index in pending
        }
        best = max(
            pending,
            key=lambda index: (
                rejection_rates[index] / max(seconds_per_doc[index], 1e-12),
                -seconds_per_doc[index],
            ),
        )
        steps.append(
            RuleStep(rules[best], seconds_per_doc[best], rejection_rates[best])
        )
        pending.remove(best)
        outcome_counts = Counter(
            {outcome: n for outcome, n in outcome_counts.items() if not outcome[best]}
        )
    return tuple(steps)


def _profile_rules(
    rules: Sequence[QualityRule],
    report: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    for batch in slice_text_batches(batches):
        base_stats = Statistics(TextBatch(batch["text"]))
        for name in report:
            getattr(base_stats, name)
        seconds = []
        outcomes = np.zeros((len(batch), len(rules)), bool)
        for index, rule in enumerate(rules):
            stats_copy = base_stats.subset(np.ones(len(batch), bool))
            start_time = time.thread_time()
            outcomes[:, index] = rule.rejects(stats_copy)
            seconds.append(time.thread_time() - start_time)
        yield {"seconds": [seconds], "verdicts": [outcomes.tolist()]}
