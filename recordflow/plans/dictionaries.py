"""Fill dictionaries from schools' submissions and report conflicting submissions.

Submissions are grouped by dictionary and code after trimming spaces; a code is
ambiguous when its non-NULL labels take two or more distinct values (case
matters).  A dictionary load adds new unambiguous codes, never relabels a code it
already holds, and refuses ambiguous ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.joins import flag_in
from recordflow.session import new_run_dir
from recordflow.sinks.tables import materialize, overwrite_table
from recordflow.sources.tables import SchoolTables

# Dictionary name in submissions -> (dictionary table, code column, label column).
DICTIONARY_TABLES = {
    "class": ("class_dict", "class_code", "class_name"),
    "subject": ("subject_dict", "subject_code", "subject_name"),
}


def submitted_labels(entries: DataFrame, dictionary: str | None = None) -> DataFrame:
    """Per (dictionary, code): distinct trimmed non-NULL labels (sorted) and entry count."""
    trimmed = entries.select(
        "dictionary", F.trim(F.col("code"), F.lit(" ")).alias("code"), F.trim(F.col("label"), F.lit(" ")).alias("label")
    )
    if dictionary is not None:
        trimmed = trimmed.where(F.col("dictionary") == F.lit(dictionary))
    # distinct labels first, so each code's label list is built from a handful of rows
    per_label = trimmed.groupBy("dictionary", "code", "label").agg(F.count(F.lit(1)).alias("n"))
    return per_label.groupBy("dictionary", "code").agg(
        F.sort_array(F.collect_list("label")).alias("labels"), F.sum("n").cast("bigint").alias("n_entries")
    )


def dictionary_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Codes submitted with conflicting labels, which a dictionary load refuses."""
    tables = SchoolTables(spark, root)
    parts = []
    for name, (table, code_col, _) in DICTIONARY_TABLES.items():
        labels = submitted_labels(tables["dictionary_entries"], name).where(F.size("labels") >= 2)
        known = tables[table].select(F.col(code_col).alias("code"))
        parts.append(flag_in(labels, known, ["code"], "in_dictionary"))
    out = parts[0].unionByName(parts[1])
    return out.select("dictionary", "code", "labels", "n_entries", "in_dictionary")


def load_dictionary(
    spark: SparkSession,
    root: str,
    dictionary: str = "class",
    folder: str | None = None,
    submissions: str = "dictionary_entries",
) -> DataFrame:
    """The dictionary after adding new unambiguous codes; refused codes are reported.

    Writes the codes refused from the table ``submissions`` and the rewritten dictionary (unique codes) under
    ``folder`` and returns the dictionary read back, with ``is_new``.  A dictionary that an earlier
    load left in ``folder`` is extended, and delivery loads into the same folder use the result.
    """
    tables = SchoolTables(spark, root, folder)
    table, code_col, label_col = DICTIONARY_TABLES[dictionary]
    folder = folder or new_run_dir(spark, f"dictionary_{dictionary}")
    current = tables[table].select(F.col(code_col).alias("code"), F.col(label_col).alias("label"))
    labels = flag_in(submitted_labels(tables[submissions], dictionary), current, ["code"], "_held")
    fresh = labels.where(~F.col("_held"))
    refused = fresh.where(F.size("labels") >= 2).select("code", "labels", "n_entries")
    added = fresh.where(F.size("labels") == 1).select("code", F.col("labels")[0].alias("label"))
    overwrite_table(refused, f"{folder}/refused/submissions={submissions}/dictionary={dictionary}")
    result = current.withColumn("is_new", F.lit(False)).unionByName(added.withColumn("is_new", F.lit(True)))
    result = materialize(result, table)  # it reads the table that it replaces
    overwrite_table(result, f"{folder}/{table}")
    return spark.read.schema(result.schema).parquet(f"{folder}/{table}")


# ---------------------------------------------------------------- reference SQL

_SUBMITTED = """WITH e AS (
  SELECT dictionary, trim(code, ' ') AS code, trim(label, ' ') AS label FROM dictionary_entries),
g AS (
  SELECT dictionary, code, list_sort(list_distinct(list(label) FILTER (WHERE label IS NOT NULL))) AS labels,
         count(*) AS n_entries
  FROM e GROUP BY dictionary, code)"""

DICTIONARY_CONFLICTS_SQL = f"""{_SUBMITTED}
SELECT dictionary, code, labels, n_entries,
       CASE dictionary WHEN 'class' THEN EXISTS (SELECT 1 FROM class_dict d WHERE d.class_code = g.code)
                       ELSE EXISTS (SELECT 1 FROM subject_dict d WHERE d.subject_code = g.code) END AS in_dictionary
FROM g WHERE dictionary IN ('class', 'subject') AND len(labels) >= 2"""

LOAD_DICTIONARY_SQL = f"""{_SUBMITTED}
SELECT class_code AS code, class_name AS label, FALSE AS is_new FROM class_dict
UNION ALL
SELECT code, labels[1], TRUE FROM g
WHERE dictionary = 'class' AND len(labels) = 1
  AND NOT EXISTS (SELECT 1 FROM class_dict d WHERE d.class_code = g.code)"""
