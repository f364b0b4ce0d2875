"""Resolve a class's department from an alias table, or predict it from the class name."""

from collections import defaultdict

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import all_not_null
from tablewright.operators.custom import Record, map_with_lookup
from tablewright.operators.integrity import mark_exists
from tablewright.plans.college.records import with_full_department
from tablewright.scratch import materialize

RESOLVED_SCHEMA = (
    "tid string, cno string, dept string, resolved_dept string, status string"
)


def resolve_departments(raw_class: DataFrame, dept_alias: DataFrame) -> DataFrame:
    """Return each class row with its ``resolved_dept`` and a ``status`` of resolved, ambiguous or unknown."""
    return map_with_lookup(
        raw_class.select("tid", "cno", "dept"),
        dept_alias.where(all_not_null("spelling", "full_name")),
        _resolve_department,
        RESOLVED_SCHEMA,
        prepare=_index_aliases,
    )


def _index_aliases(aliases: list[Record]) -> dict[str, set[str]]:
    full_names_by_alias = defaultdict(set)
    for alias in aliases:
        full_names_by_alias[alias["spelling"].strip(" ").lower()].add(
            alias["full_name"]
        )
    return full_names_by_alias


def _resolve_department(row: Record, meanings: dict[str, set[str]]) -> list[Record]:
    dept = row["dept"]
    candidates = () if dept is None else meanings.get(dept.strip(" ").lower(), ())
    if len(candidates) == 1:
        return [{**row, "resolved_dept": min(candidates), "status": "resolved"}]
    return [
        {
            **row,
            "resolved_dept": dept,
            "status": "ambiguous" if candidates else "unknown",
        }
    ]


def predict_departments(
    training: DataFrame, classes: DataFrame, num_features: int = 1 << 14
) -> DataFrame:
    """Add ``predicted_dept`` to ``classes`` using naive Bayes on the tokens in ``cname``.

    ``training`` must have ``cname`` and ``known_dept``; if it is empty, predictions are null. Tokens are hashed
    into ``num_features`` features, which bounds the model size; colliding tokens share a feature.
    """
    if training.isEmpty():
        return classes.withColumn("predicted_dept", F.lit(None).cast("string"))
    tokens = F.regexp_extract_all(F.lower("cname"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    stages = [
        StringIndexer(inputCol="known_dept", outputCol="label"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        NaiveBayes(smoothing=0.01, rawPredictionCol="", probabilityCol=""),
    ]
    model = Pipeline(stages=stages).fit(training.withColumn("words", tokens))
    predicted_dept = F.lit(list(model.stages[0].labels))[
        F.col("prediction").cast("int")
    ]
    scored = model.transform(classes.withColumn("words", tokens))
    return scored.select(*classes.columns, predicted_dept.alias("predicted_dept"))


def infer_with_holdout(raw_class: DataFrame, dept_alias: DataFrame) -> DataFrame:
    """Predict departments for unlabeled classes and for the holdout set (class numbers ending in 0 or 5)."""
    classes = with_full_department(raw_class.where(all_not_null("cno", "cname")))
    flagged = mark_exists(
        classes, dept_alias.select(F.col("full_name").alias("dept")), "dept", "known"
    )
    known_dept = F.when(F.col("known"), F.col("dept")).alias("known_dept")
    examples = materialize(flagged.select("cno", "cname", known_dept).distinct())
    is_training = F.isnotnull("known_dept") & ~F.right("cno", F.lit(1)).isin("0", "5")
    return predict_departments(
        examples.where(is_training), examples.where(~is_training)
    )
