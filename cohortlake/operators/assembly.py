"""Assembling a register of visits from reference individuals.

The reference says who exists, when they came and what they weighed; the lines of
the existing register hold everything else of a visit (visit code, blood values,
questionnaire fields). Each sub-cohort takes its own people:

- ``VIP``: every dated visit of every reference individual;
- ``MO``: the first individuals with a line there, up to the quota, one visit each;
- ``MA``: the first women with a line there, up to the quota, one visit each.

A visit is matched with the line of the same individual and sub-cohort that is
nearest in date. A line belongs to one visit only, the nearest one to it; a visit
without a line keeps its reference values and has null elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import body_mass_index, reanchor_dates, subject_number
from cohortlake.operators.register import REGISTER_COLUMNS
from cohortlake.operators.tables import unpivot_visits

# Individuals taken into the two smaller sub-cohorts.
SMALL_QUOTAS = {"MA": 5, "MO": 5}
# What a visit takes from the reference; the other register columns come from its line.
REFERENCE_COLUMNS = ("subject_id", "sex", "height", "weight")
VISIT = ["delproj", "subject_id", "date", "age"]


def reference_visits(individuals: DataFrame, register: DataFrame, quotas: dict[str, int] | None = None) -> DataFrame:
    """Visits to be registered: ``delproj, subject_id, sex, height, weight, date, age``.

    The two smaller sub-cohorts have no visits in the reference. They take the date
    of the individual's first line there, and the weight of the age-50 visit.
    """
    quotas = SMALL_QUOTAS if quotas is None else quotas
    people = individuals.dropDuplicates(["subject_id"])
    visits = unpivot_visits(people, ["subject_id", "sex", "height"]).filter(F.col("date").isNotNull())
    out = visits.select(F.lit("VIP").alias("delproj"), *REFERENCE_COLUMNS, "date", F.col("VIP_yr").alias("age"))
    for name, n in sorted(quotas.items()):
        chosen = people.filter(F.lower("sex") == "f") if name == "MA" else people
        first = register.filter((F.col("delproj") == name) & F.col("pdatum").isNotNull()).groupBy("subject_id").agg(F.min("pdatum").alias("date"))
        out = out.unionByName(chosen.join(first, "subject_id").orderBy(subject_number("subject_id"), "subject_id").limit(n).select(
            F.lit(name).alias("delproj"), "subject_id", "sex", "height", F.col("vip50_weight").alias("weight"), "date", F.lit("50").alias("age")))
    return out


def nearest_lines(visits: DataFrame, lines: DataFrame) -> DataFrame:
    """Each visit of ``VISIT`` columns with the nearest line of its individual in ``lines(delproj, subject_id, pdatum, ...)``.

    Ties go to the earlier date, then the smaller ``pat_code``. If two visits are
    nearest to one line, the one closer to it gets it. Returns the ``VISIT`` columns and ``line``.
    """
    apart = F.abs(F.date_diff("date", "pdatum"))
    line = F.struct(*[F.col(c) for c in lines.columns if c not in ("delproj", "subject_id")])
    pairs = visits.select(*VISIT).join(lines.filter(F.col("pdatum").isNotNull()), ["delproj", "subject_id"])
    nearest = pairs.groupBy(*VISIT).agg(F.min_by(F.struct(apart.alias("apart"), line.alias("line")), F.struct(apart, "pdatum", "pat_code")).alias("n"))
    owners = nearest.groupBy("delproj", "subject_id", F.col("n.line.pat_code")).agg(
        F.min_by(F.struct("date", "age", "n.line"), F.struct("n.apart", "date", "age")).alias("v"))
    return owners.select("delproj", "subject_id", "v.date", "v.age", "v.line")


def assemble(individuals: DataFrame, register: DataFrame, quotas: dict[str, int] | None = None) -> DataFrame:
    """The assembled register, in the columns of ``register``.

    BMI is computed anew, and the questionnaire date is moved along with the
    visit date as ``reanchor_dates`` does.
    """
    lines = register.select(*[c for c in REGISTER_COLUMNS if c not in ("sex", "height", "weight", "bmi")])
    visits = reference_visits(individuals, register, quotas)
    matched = visits.join(nearest_lines(visits, lines), VISIT, "left")
    rows = matched.select(*VISIT, "sex", "height", "weight", *[F.col(f"line.{c}").alias(c) for c in lines.columns if c not in VISIT])
    _, new_q = reanchor_dates("pdatum", "q_date", "date")
    changed = {"bmi": body_mass_index("weight", "height"), "pdatum": F.col("date"), "q_date": new_q}
    return rows.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in REGISTER_COLUMNS])
