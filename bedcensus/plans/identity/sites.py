"""Group the ids that refer to the same hospital across renames and relocations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from bedcensus.functions.formatting import normalize_text
from bedcensus.operators.components import connected_components
from bedcensus.operators.salted import with_group_aggregates
from bedcensus.operators.temporal import latest_per_key, up_to
from bedcensus.schema import PK, WEEK

LINKING_ATTRIBUTES = ("hospital_name", "address")


def link_sites(hospitals: DataFrame) -> DataFrame:
    """Assign each hospital a ``site_pk`` (the lowest id in its site) and a ``site_size``.

    Hospitals in the same zip are linked if they share a name or an address, ignoring case and leading or
    trailing spaces. A site is a connected component of these links.
    """
    normalized = hospitals.withColumns(
        {attribute: normalize_text(attribute) for attribute in LINKING_ATTRIBUTES}
    )
    link_key = ["zip", "attribute", "text"]
    link_values = normalized.unpivot(
        [PK, "zip"], list(LINKING_ATTRIBUTES), "attribute", "text"
    )
    link_values = link_values.filter("zip IS NOT NULL AND text <> ''")
    # Linking each hospital to the lowest id with the same key yields the same components as linking every pair.
    aggregates = [F.min(PK).alias("lowest"), count("*").alias("holders")]
    edges = with_group_aggregates(
        link_values, link_key, aggregates, spread_by=PK, having="holders > 1"
    )
    components = connected_components(edges, PK, "lowest", near="zip").toDF(
        PK, "site_pk"
    )

    members = components.union(components.select("site_pk", "site_pk").distinct())
    members_with_size = with_group_aggregates(
        members, ["site_pk"], [count("*").alias("site_size")], spread_by=PK
    )
    sites = hospitals.join(members_with_size, PK, "left")
    return sites.selectExpr(
        PK, f"coalesce(site_pk, {PK}) AS site_pk", "coalesce(site_size, 1) AS site_size"
    )


def silent_sites(
    hospitals: DataFrame, beds: DataFrame, as_of: date | None
) -> DataFrame:
    """Return the sites that reported previously but have no report under any of their ids in the report week.

    Unlike a per-id check, this excludes hospitals that now report under a new id. Each site carries the id and
    name from its latest report, with ties broken by the highest id.
    """
    latest_weeks = (
        up_to(beds, WEEK, as_of).groupBy(PK).agg(F.max(WEEK).alias("last_reported"))
    )
    site_reports = (
        link_sites(hospitals)
        .join(latest_weeks, PK)
        .join(hospitals.select(PK, "hospital_name"), PK)
    )
    nonreporting = latest_per_key(
        site_reports, ["site_pk"], ["last_reported", PK]
    ).filter(col("last_reported") < lit(as_of))
    return nonreporting.select(
        "site_pk", "site_size", PK, "hospital_name", "last_reported"
    )
