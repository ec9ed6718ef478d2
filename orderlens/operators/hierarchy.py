"""Reporting-tree operators over ``employees.reports_to``.

A link counts only when it leads to an employee on file; a link to an unknown
id ends the chain.  Both operators iterate joins on Spark and cut the lineage
with ``checkpoint()`` after each round, so the plan stays small however deep
the tree is; the driver only sees one count per round.

* ``reporting_depth`` uses pointer doubling: each round replaces every
  employee's jump target by its target's target, so a chain of length L is
  resolved in about log2(L) rounds.  Employees whose chain runs into a cycle
  never reach a top and get NULL depth and top.
* ``team_members`` expands (member, manager) pairs one level per round and
  keeps only pairs not seen before, so it ends on cycles too; the number of
  rounds is the depth of the tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.joins import bounded_broadcast
from orderlens.session import checkpoint_dir


def _links(employees: DataFrame) -> DataFrame:
    """(employee_id, parent): parent is ``reports_to`` when that id is on file, else NULL."""
    ids = employees.select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    links = (
        employees.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.min("reports_to").alias("reports_to"))
    )
    on_file = ids.select(F.col("employee_id").alias("reports_to"), F.lit(True).alias("_known"))
    return links.join(on_file, "reports_to", "left").select(
        "employee_id", F.when(F.col("_known"), F.col("reports_to")).alias("parent")
    )


def reporting_depth(employees: DataFrame) -> DataFrame:
    """Per employee: links followed up to the head of its chain, and that head.

    ``depth`` is 0 and ``top_id`` the employee itself when it reports to
    nobody on file; both are NULL when the chain returns to an employee
    already visited.
    """
    checkpoint_dir(employees.sparkSession)
    links = _links(employees).checkpoint()
    # jump: the employee reached after `hops` links, stopping at a head.
    jump = links.select(
        "employee_id",
        F.coalesce(F.col("parent"), F.col("employee_id")).alias("target"),
        F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("hops"),
    ).checkpoint()
    n = jump.count()
    rounds = 0
    while (1 << rounds) <= n:
        # One row per employee, joined by target: broadcast once proven small, so a
        # head above a third of all employees is not routed to a single task.
        step = bounded_broadcast(
            jump.select(
                F.col("employee_id").alias("target"), F.col("target").alias("next_target"), F.col("hops").alias("next_hops")
            )
        )
        jump = (
            jump.join(step, "target", "left")
            .select(
                "employee_id",
                F.coalesce("next_target", "target").alias("target"),
                (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
            )
            .checkpoint()
        )
        rounds += 1
    heads = links.where(F.col("parent").isNull()).select(F.col("employee_id").alias("target"), F.lit(True).alias("_head"))
    return jump.join(heads, "target", "left").select(
        "employee_id",
        F.when(F.col("_head"), F.col("hops")).cast("int").alias("depth"),
        F.when(F.col("_head"), F.col("target")).alias("top_id"),
    )


def team_members(employees: DataFrame) -> DataFrame:
    """Pairs (manager_id, member_id): the member's chain of links reaches the manager.

    Every employee is a member of its own team.  Each pair appears once, also
    when links form a cycle; the search ends when a round finds no new pair.
    """
    checkpoint_dir(employees.sparkSession)
    links = _links(employees).checkpoint()
    up = bounded_broadcast(
        links.where(F.col("parent").isNotNull()).select(
            F.col("employee_id").alias("manager_id"), F.col("parent").alias("next_manager")
        )
    )
    pairs = links.select(F.col("employee_id").alias("member_id"), F.col("employee_id").alias("manager_id")).checkpoint()
    frontier = pairs
    while True:
        candidates = frontier.join(up, "manager_id").select("member_id", F.col("next_manager").alias("manager_id")).distinct()
        new = candidates.join(pairs, ["member_id", "manager_id"], "left_anti").checkpoint()
        if new.isEmpty():
            break
        pairs = pairs.unionByName(new).checkpoint()
        frontier = new
    return pairs
