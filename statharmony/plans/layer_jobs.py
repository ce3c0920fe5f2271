"""Jobs over the raw layer: checks, audits, value lists, unit conversion and sums.

Each job builds the raw layer from the corpus tables in the given folder (the
import plan is lazy, so Catalyst optimizes the whole job at once) and returns a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statharmony.config import DEFAULT, Config
from statharmony.functions.text import normalize_text
from statharmony.operators import aggregate as A
from statharmony.operators import lists as L
from statharmony.operators import ordering as O
from statharmony.operators import quality as Q
from statharmony.operators import series as S
from statharmony.operators import units as U
from statharmony.operators.packed import unrolled
from statharmony.plans import imports as I
from statharmony.plans.pipeline import audited_layer
from statharmony.session import run_folder, saved_table
from statharmony.sources.tables import read_table

IDENTITY = ["document", "variable", "sheet_row", "year"]


def _raw(spark, d, cfg: Config = DEFAULT) -> DataFrame:
    return I.load_raw(spark, d, cfg)


def _saved_raw(spark, d) -> DataFrame:
    """The raw layer written once, for jobs that read it several times."""
    return saved_table(_raw(spark, d), "raw")


def listed_columns(df: DataFrame, cfg: Config = DEFAULT) -> list[str]:
    """Columns exported as value lists: every column but year and value."""
    return [c for c in df.columns if c not in (cfg.year_column, cfg.value_column)]


# Checks on the raw layer.

def check_mandatory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required cells of the raw layer that are NULL or empty."""
    return Q.check_mandatory(_raw(spark, tables_dir))


def check_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of raw rows equal in every canonical column, value included."""
    return Q.check_duplicates(I.saved_rows(spark, tables_dir))


def check_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implausible year labels and reversed ranges among the raw layer's years."""
    return Q.check_years(_raw(spark, tables_dir))


def validate_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mandatory, year and duplicate findings per document."""
    return Q.validate_long(I.saved_rows(spark, tables_dir))


def audit_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audited id cells that are NULL or blank."""
    return Q.audit_non_empty(_raw(spark, tables_dir))


def audit_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value texts that are not plain unsigned decimals."""
    return Q.audit_numeric(_raw(spark, tables_dir))


def audit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All audit findings of the default check mapping, labelled by check."""
    return Q.audit_table(_saved_raw(spark, tables_dir))


def invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with audit findings; writes the report and the audited layer
    (value parsed) to a new run folder and returns the report."""
    raw = _saved_raw(spark, tables_dir)
    report = Q.invalid_rows(raw).select(*IDENTITY, "invalid_columns")
    out = run_folder(spark, "audit")
    report.write.mode("overwrite").parquet(f"{out}/invalid_rows")
    audited_layer(raw).write.mode("overwrite").parquet(f"{out}/audited")
    return spark.read.parquet(f"{out}/invalid_rows")


def findings_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document and check: finding rows and distinct raw rows involved."""
    packed = I.saved_rows(spark, tables_dir)
    raw = unrolled(packed)
    per_row = Q.check_mandatory(raw).select("document", F.lit("mandatory").alias("check"), *IDENTITY[1:]).unionByName(
        Q.audit_table(raw).select("document", "check", *IDENTITY[1:])
    )
    row_counts = per_row.groupBy("document", "check").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct(*IDENTITY[1:]).alias("rows_affected"),
    )
    findings = Q.validate_long(packed)
    years = findings.filter(F.col("check").isin("out_of_range", "start_after_end")).groupBy("document", "check").agg(
        F.count(F.lit(1)).alias("findings"), F.lit(0).cast("long").alias("rows_affected")
    )
    dups = findings.filter(F.col("check") == "duplicate").groupBy("document", "check").agg(
        F.count(F.lit(1)).alias("findings"), F.sum("row_count").alias("rows_affected")
    )
    out = row_counts.unionByName(years).unionByName(dups)
    return out.select("document", "check", F.col("findings").cast("long"), F.col("rows_affected").cast("long"))


def polity_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalized polity and variable: usable numbers and their year span."""
    raw = audited_layer(_raw(spark, tables_dir))
    usable = raw.filter(F.col("value").isNotNull() & F.col("year").rlike(r"^[0-9]{4}$"))
    return usable.groupBy("polity", "variable").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min(F.col("year").cast("int")).alias("first_year"),
        F.max(F.col("year").cast("int")).alias("last_year"),
        F.count_distinct("document").alias("documents"),
    )


# Ordering and value lists.

def canonical_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw layer in canonical order with positions from 1."""
    raw = _saved_raw(spark, tables_dir).drop("sheet_row")
    return O.canonical_sort(raw)


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct values of each listed column of the raw layer."""
    raw = _raw(spark, tables_dir)
    return L.distinct_values(raw, listed_columns(raw))


def approx_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct counts of each listed column of the raw layer."""
    raw = _raw(spark, tables_dir)
    return L.approx_distinct_values(raw, listed_columns(raw))


def drop_empty_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a stage over the raw layer would drop an all-NULL footnotes column."""
    from statharmony.operators.fixpoint import drop_footnotes_decision

    raw = _raw(spark, tables_dir)
    return drop_footnotes_decision(raw, raw)


def changed_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-layer cells of continent and polity that key normalization changed."""
    verbatim = I.raw_rows(*I.corpus(spark, tables_dir), keep_verbatim=("continent", "polity"))
    pairs = {c: (F.col(f"_verbatim_{c}"), normalize_text(F.col(f"_verbatim_{c}"))) for c in ("continent", "polity")}
    return A.changed_cells_aligned(verbatim, pairs)


# Units and sums.

def _unit_rules(spark, d, cfg: Config = DEFAULT) -> DataFrame:
    return U.load_unit_rules(read_table(spark, d, "unit_rules"), cfg)


# Reference SQL (DuckDB): unit rules of every sheet but the unit-name list.
LOAD_UNIT_RULES_SQL = """
SELECT rule_id, rule_file, sheet_name, commodity_key, unit_source, unit_target, unit_factor, unit_offset
FROM unit_rules
WHERE sheet_name <> 'master_unit'
"""


def load_unit_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit conversion rules of every sheet but the unit-name list."""
    return _unit_rules(spark, tables_dir)


def conform_unit_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit rules with normalized match keys."""
    return U.conform_unit_rules(_unit_rules(spark, tables_dir))


def check_unit_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the unit rules; empty lets the stage run."""
    return U.check_unit_rules(U.conform_unit_rules(_unit_rules(spark, tables_dir)))


def _converted(spark, d, with_prefix: bool) -> U.Conversion:
    raw = audited_layer(I.raw_rows(*I.corpus(spark, d)))
    rules = U.usable_rules(_unit_rules(spark, d))
    return U.convert_units(raw, rules, with_prefix=with_prefix)


def convert_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw values converted by the commodity's or the all-commodity unit rule."""
    conv = _converted(spark, tables_dir, with_prefix=False)
    return unrolled(conv.rows).select(*IDENTITY, "unit", "value", F.col("_unit_rule_id").alias("rule_id"))


def convert_prefixed_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw values converted with numeric unit prefixes folded in."""
    conv = _converted(spark, tables_dir, with_prefix=True)
    return unrolled(conv.rows).select(*IDENTITY, "unit", "value", F.col("_unit_rule_id").alias("rule_id"))


def unit_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows matched per unit rule, applied commodity, raw unit and prefix."""
    return U.unit_match_counts(_converted(spark, tables_dir, with_prefix=True))


def unit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit rules joined to their match counts."""
    counts = U.unit_match_counts(_converted(spark, tables_dir, with_prefix=True))
    return U.unit_audit(_unit_rules(spark, tables_dir), counts)


def unmatched_unit_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit rules no row used."""
    counts = U.unit_match_counts(_converted(spark, tables_dir, with_prefix=True))
    return U.unmatched_unit_rules(_unit_rules(spark, tables_dir), counts)


def _standardized(spark, d) -> U.StandardizeResult:
    raw = audited_layer(I.saved_rows(spark, d))
    return U.standardize(raw, _unit_rules(spark, d), exclude=("sheet_row",))


def standardize_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalize layer: converted units, rows equal apart from value summed."""
    return _standardized(spark, tables_dir).layer


def layer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in, out, collapsed, matched and unmatched for the unit layer."""
    return _standardized(spark, tables_dir).summary


def sum_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows equal in every column but value, merged by summing value."""
    raw = audited_layer(I.saved_rows(spark, tables_dir))
    return A.sum_duplicates(raw, "value", exclude=("sheet_row",))


def duplicate_group_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows that sum_duplicates merges, with their group sizes."""
    raw = audited_layer(I.saved_rows(spark, tables_dir))
    out = A.duplicate_group_rows(raw, "value", exclude=("sheet_row",))
    return out.select(*IDENTITY, "value", "group_size")


# Series across yearbooks.

def reconcile_yearbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One figure per polity, commodity, variable, unit and year, from the latest edition."""
    return S.reconcile_yearbooks(_standardized(spark, tables_dir).rows)


def fill_year_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete yearly series, with missing years interpolated and marked."""
    return S.fill_year_gaps(reconcile_yearbooks(spark, tables_dir))


def suspect_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely transcription errors: figures far from both neighbouring years."""
    return S.suspect_figures(audited_layer(_raw(spark, tables_dir)))
