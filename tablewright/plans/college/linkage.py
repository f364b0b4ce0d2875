"""Record linkage: match student rows that have no id to the most likely known student.

Rows are compared with known students at several match levels, from full name and birth date down to
partial matches. The strictest level with any candidates proposes the student with the most matching rows.
Match probabilities are estimated by masking the ids of a holdout sample (the ``trial`` rows) and linking it.
Candidates are aggregated by blocking key, so even a name shared by thousands causes no pairwise record join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import all_not_null
from tablewright.operators.dedup import dedup_by_key, top_per_key
from tablewright.operators.grouping import count_by, sum_by
from tablewright.operators.joins import lookup, anti_join
from tablewright.operators.similar_texts import one_edit_matches
from tablewright.operators.sketches import is_sampled
from tablewright.plans.college.identity import (
    with_normalized_names,
    with_full_name,
    nullify_placeholder_dob,
)
from tablewright.plans.college.records import STUDENT_COLUMNS, with_parsed_dob
from tablewright.scratch import materialize

EXACT = "name and birth date"
TYPO = "name but for a typo, and birth date"
# Match levels, strictest first. Each maps to (name column to match, whether the birth date must match too).
MATCH_LEVELS = {
    EXACT: ("name", True),
    TYPO: ("name", True),
    "last name and birth date": ("lname", True),
    "first name and birth date": ("fname", True),
    "name": ("name", False),
}
_LOOSE_MATCH_LEVELS = [level for level in MATCH_LEVELS if level not in (EXACT, TYPO)]

_PROBE_COLUMNS = ("trial", "fname", "lname", "dob")
_BLOCKING_KEY = ("matched_on", "key_name", "key_dob")
_EVIDENCE_COLUMNS = ("matched_on", "rivals")
_RIVAL_COUNT_CAP = 2


class StudentLinker:
    """Links student rows that have the columns ``sid``, ``fname``, ``lname`` and a string ``dob``.

    All rows take part in matching. Only the probabilities are estimated from a holdout: ``holdout_fraction`` of
    the rows with an id, sampled by content hash. A larger holdout would leave fewer records to match against.
    """

    def __init__(self, rows: DataFrame, holdout_fraction: float = 0.1) -> None:
        is_holdout = F.isnotnull("sid") & is_sampled(
            F.struct(*rows.columns), holdout_fraction
        )
        self._rows = rows
        self._records = materialize(
            _normalize_for_matching(
                count_by(rows, [*STUDENT_COLUMNS, is_holdout.alias("trial")], "rows")
            )
        )
        self._proposals = _propose_matches(with_full_name(self._records))

    def reliability(self) -> DataFrame:
        """Estimate ``match_probability`` per match level and number of competing candidates (capped at 2)."""
        correct_count = F.when(
            F.col("sid") == F.col("proposed_sid"), F.col("rows")
        ).otherwise(0)
        return (
            lookup(
                self._records.where("trial"), self._proposals, _PROBE_COLUMNS, "inner"
            )
            .groupBy(*_EVIDENCE_COLUMNS)
            .agg(F.sum("rows").alias("trials"), F.sum(correct_count).alias("correct"))
            .withColumn(
                "match_probability", (F.col("correct") + 1) / (F.col("trials") + 2)
            )
        )

    def assign(self, min_probability: float = 0.6) -> DataFrame:
        """Return each row that has no id, with its ``matched_on`` level, ``match_probability`` and assigned ``sid``.

        The sid stays null if no student matches or the probability is below ``min_probability``.
        The probability defaults to 0.5 for evidence not seen in the holdout, and is capped at 0.5 when
        the top candidates are tied.
        """
        scored_matches = lookup(
            self._proposals.where("NOT trial"), self.reliability(), _EVIDENCE_COLUMNS
        )
        unidentified = self._rows.where(F.isnull("sid")).drop("sid")
        probes = _normalize_for_matching(
            unidentified.withColumns({"row": F.struct("*"), "trial": F.lit(False)})
        )
        probability = F.least(
            F.zeroifnull("match_probability"), F.when(F.col("tied"), 0.5)
        )
        return lookup(
            probes, scored_matches.fillna({"match_probability": 0.5}), _PROBE_COLUMNS
        ).select(
            "row.*",
            "matched_on",
            probability.alias("match_probability"),
            F.when(probability >= min_probability, F.col("proposed_sid")).alias("sid"),
        )


def _normalize_for_matching(rows: DataFrame) -> DataFrame:
    return nullify_placeholder_dob(with_normalized_names(with_parsed_dob(rows)))


def _propose_matches(records: DataFrame) -> DataFrame:
    """Return the best candidate and its evidence for each holdout or unidentified record that has a match."""
    known = records.where(F.isnotnull("sid")).withColumnRenamed("trial", "hidden")
    probes = materialize(
        records.where("trial OR sid IS NULL").select(*_PROBE_COLUMNS, "name").distinct()
    )
    exact_matches = _select_best_candidates(
        _with_blocking_keys(probes, [EXACT]), _with_blocking_keys(known, [EXACT])
    )

    # Most records match exactly, so few reach the more expensive match levels.
    unmatched = materialize(anti_join(probes, exact_matches, _PROBE_COLUMNS))
    typos = materialize(
        one_edit_matches(unmatched, known, ["dob"], "name").toDF(
            "dob", "name", "known_name"
        )
    )
    corrected = (
        lookup(unmatched, typos, ["dob", "name"], "inner")
        .withColumn("name", F.col("known_name"))
        .drop("known_name")
    )
    keyed_probes = _with_blocking_keys(corrected, [TYPO]).union(
        _with_blocking_keys(unmatched, _LOOSE_MATCH_LEVELS)
    )
    return exact_matches.union(
        _select_best_candidates(
            materialize(keyed_probes),
            _with_blocking_keys(known, [TYPO, *_LOOSE_MATCH_LEVELS]),
        )
    )


def _with_blocking_keys(records: DataFrame, levels: list[str]) -> DataFrame:
    """Add the ``_BLOCKING_KEY`` columns, one row per record and match level whose required fields are non-null."""
    keys = []
    for level in levels:
        name_col, needs_dob = MATCH_LEVELS[level]
        fields = (F.lit(level), F.col(name_col), F.when(F.lit(needs_dob), F.col("dob")))
        key = F.struct(
            *(
                field.alias(alias)
                for field, alias in zip(fields, _BLOCKING_KEY, strict=True)
            )
        )
        keys.append(
            F.when(
                all_not_null(name_col, "dob") if needs_dob else all_not_null(name_col),
                key,
            )
        )
    keyed_records = records.withColumn("key", F.explode(F.array(*keys))).where(
        F.isnotnull("key")
    )
    return keyed_records.select(*records.columns, "key.*")


def _select_best_candidates(probes: DataFrame, known: DataFrame) -> DataFrame:
    """Select each probe's best candidate at its strictest matching level. Holdout probes ignore holdout rows."""
    probe_keys = probes.select(*_BLOCKING_KEY, "trial").distinct()
    eligible_records = lookup(known, probe_keys, _BLOCKING_KEY, "inner").where(
        "NOT (trial AND hidden)"
    )
    match_counts = sum_by(eligible_records, [*probe_keys.columns, "sid"], ["rows"])
    top_candidates = top_per_key(
        match_counts,
        probe_keys.columns,
        [F.desc("rows"), F.asc("sid")],
        _RIVAL_COUNT_CAP + 1,
    )
    # A name can have several spelling corrections, and the candidates from all of them compete.
    candidates = sum_by(
        lookup(probes, top_candidates, probe_keys.columns, "inner"),
        [*_PROBE_COLUMNS, "matched_on", "sid"],
        ["rows"],
    )
    sort_key = F.struct(-F.col("rows"), "sid")
    best_per_level = candidates.groupBy(*_PROBE_COLUMNS, "matched_on").agg(
        F.min(sort_key)["sid"].alias("proposed_sid"),
        (F.min(sort_key)["sid"] != F.max(F.struct("rows", "sid"))["sid"]).alias("tied"),
        F.least(F.count("*") - 1, F.lit(_RIVAL_COUNT_CAP)).alias("rivals"),
    )
    return materialize(
        dedup_by_key(
            best_per_level,
            _PROBE_COLUMNS,
            [F.array_position(F.lit(list(MATCH_LEVELS)), F.col("matched_on"))],
        )
    )
