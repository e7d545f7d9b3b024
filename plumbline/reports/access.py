"""Role-based access control. Rows are written to a folder per role and scope, and access is granted by folder."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import Sql
from plumbline.functions.aggregates import total
from plumbline.functions.dates import days_between
from plumbline.functions.labels import is_in, quoted
from plumbline.functions.numeric import safe_divide
from plumbline.operators.frames import (
    select_columns,
    with_columns,
    create_literal_df,
    union_by_name,
    aggregate_by,
    zero_if_null,
)
from plumbline.operators.joins import left_join_all, lookup
from plumbline.plans import Warehouse, terms
from plumbline.plans.metrics.cash import AGING_TOTALS, get_open_items
from plumbline.plans.metrics.procurement import IS_DELIVERED, IS_ON_TIME, VENDOR_SCORES
from plumbline.plans.metrics.safety import incident_rate
from plumbline.session import parallel_map, checkpoint_dataframe
from plumbline.sources.layouts import LAYOUTS
from plumbline.sources.versions import Version
from plumbline.vocabulary import CONFIDENTIAL_COLUMNS

COMPANY_SCOPE = "ALL"
PLANT_UNIT = "Manufacturing"


@dataclass(frozen=True)
class RestrictedTopic:
    """A category of restricted data, defined by its table name prefixes and the columns that expose it."""

    tables: tuple[str, ...]
    columns: tuple[str, ...]


SAFETY = RestrictedTopic(
    ("staging.safety_", "metrics.safety_"),
    (
        "incidents",
        "incidents_all",
        "recordables_all",
        "trir_all",
        "trir_12m",
        "peak_incidents_in_window",
        "peak_window_start",
        "safety_cluster",
    ),
)
SALES = RestrictedTopic(
    (
        "staging.opportunities",
        "staging.bids",
        "metrics.latest_bid",
        "metrics.opportunities_",
        "metrics.win_rate_",
    ),
    ("opportunity_id", "weighted_open_amount"),
)
# Aging needs due dates, so hide the invoice date instead: together they would reveal the payment terms.
PAYMENT_TERMS = RestrictedTopic(
    (), ("payment_terms_days", "longest_vendor_terms_days", "invoice_date")
)


@dataclass(frozen=True)
class Role:
    """An access role. `scope_column` is the project column used for row-level filtering; None allows all jobs."""

    name: str
    scope_column: str | None = None
    barred: tuple[RestrictedTopic, ...] = ()

    @property
    def scope_id(self) -> Sql:
        return self.scope_column or quoted(COMPANY_SCOPE)

    @property
    def folder(self) -> str:
        return self.name.lower().replace(" ", "_")

    def may_read(self, table: str) -> bool:
        """Return whether the role can read the table.

        Only staging and metrics tables are shared. The reject ledger is excluded because its raw rows cannot be
        redacted by column.
        """
        is_shared = (
            table.startswith(("staging.", "metrics."))
            and table != "staging.reject_ledger"
        )
        return is_shared and not any(
            table.startswith(topic.tables) for topic in self.barred
        )

    def redact(self, rows: DataFrame) -> DataFrame:
        """Drop confidential columns and those restricted for this role."""
        return rows.drop(
            *CONFIDENTIAL_COLUMNS,
            *(column for topic in self.barred for column in topic.columns),
        )


EXECUTIVE = Role("Executive")
FINANCE = Role("Finance", barred=(SAFETY,))
UNIT_LEAD = Role("Business Unit Lead", "business_unit", (PAYMENT_TERMS,))
PROJECT_MANAGER = Role("Project Manager", "pm_employee_id", (SALES, PAYMENT_TERMS))
ROLES = (EXECUTIVE, FINANCE, UNIT_LEAD, PROJECT_MANAGER)

DETAIL_TABLES = ("staging.actual_costs", "staging.ap_invoices", "metrics.safety_detail")
# Row-level metrics published alongside DETAIL_TABLES so that each scope's totals can be recomputed.
FIGURE_TABLES = (
    "metrics.project_summary",
    "metrics.project_cost_curve",
    "metrics.project_billing_curve",
    "metrics.po_line_status",
    "metrics.ap_open_items",
    "metrics.ar_open_items",
    "metrics.change_order_detail",
    "metrics.equipment_usage_detail",
)
# Above this many scopes, per-file overhead dominates a role's write time.
FEW_SCOPES = 100
# Use the scope id as the partition folder name, or its hash if the id may not be a valid file name.
_SCOPE_FOLDER = r"if(scope_id RLIKE r'^[A-Za-z0-9][\w .-]{0,79}\z', scope_id, concat('~', sha2(scope_id, 256)))"
_INVENTORY = "staging.inventory_items"
# Staging tables without a project_id inherit their scope from a parent: table -> (parent table, join key).
_SCOPE_PARENTS = {
    "staging.po_receipts": ("staging.purchase_orders", "po_line_id"),
    "staging.bids": ("staging.opportunities", "opportunity_id"),
}


def get_scoped_table(wh: Warehouse, role: Role, table: str) -> DataFrame:
    """Return a table redacted for a role, with `scope_id` first. Rows are scoped by job, or else by business unit.

    Raises PermissionError if the role cannot read the table or the table cannot be split by scope.
    """
    if not role.may_read(table):
        raise PermissionError(f"{role.name} may not read {table}")
    df = wh[table]
    if role.scope_column is None or role.scope_column in df.columns:
        scoped_df = with_columns(df, scope_id=role.scope_id)
    elif "project_id" in df.columns:
        scoped_df = lookup(
            df,
            select_columns(
                wh["staging.projects"], "project_id", scope_id=role.scope_id
            ),
            "project_id",
        )
    else:
        raise PermissionError(
            f"{table} spans the company and cannot be narrowed to a {role.name}"
        )
    return role.redact(
        scoped_df.filter("scope_id IS NOT NULL").select("scope_id", *df.columns)
    )


def read_as_role(wh: Warehouse, role: Role, scope_id: str, table: str) -> DataFrame:
    """Read a table for one role and scope. Metrics are recomputed from only the staging rows in that scope.

    Raises PermissionError if the role cannot read the table.
    """
    if not role.may_read(table):
        raise PermissionError(f"{role.name} may not read {table}")
    if role.scope_column is None:
        return role.redact(wh[table])
    staging_dfs = wh.fetch(wh.names(*(f"staging.{export}" for export in LAYOUTS)))
    scoped_dfs = _filter_tables_to_scope(staging_dfs, role, scope_id)
    if table.startswith("staging.") and table not in scoped_dfs:
        raise PermissionError(
            f"{table} spans the company and cannot be narrowed to a {role.name}"
        )
    return role.redact(
        Warehouse(wh.spark, wh.params, given=staging_dfs | scoped_dfs)[table]
    )


def _filter_tables_to_scope(
    staging_dfs: Mapping[str, DataFrame], role: Role, scope_id: str
) -> dict[str, DataFrame]:
    """Return the staging tables that can be scoped, filtered to one scope. Inventory requires a job at the plant."""
    in_scope = F.col(role.scope_column) == scope_id
    jobs_df = staging_dfs["staging.projects"].filter(in_scope)
    job_tables = (
        name for name, df in staging_dfs.items() if "project_id" in df.columns
    )
    scoped_dfs = {
        name: lookup(staging_dfs[name], jobs_df, "project_id", "left_semi")
        for name in job_tables
    }
    scoped_dfs["staging.opportunities"] = staging_dfs["staging.opportunities"].filter(
        "false" if SALES in role.barred else in_scope
    )
    for name, (parent, key) in _SCOPE_PARENTS.items():
        if name in staging_dfs:
            scoped_dfs[name] = lookup(
                staging_dfs[name],
                scoped_dfs[parent].select(key).distinct(),
                key,
                "left_semi",
            )
    if _INVENTORY in staging_dfs:
        scoped_dfs[_INVENTORY] = staging_dfs[_INVENTORY].filter(
            jobs_df.filter(F.col("business_unit") == PLANT_UNIT).exists()
        )
    return {
        name: df.select(*staging_dfs[name].columns) for name, df in scoped_dfs.items()
    }


def write_role_folders(
    wh: Warehouse, publication: Version, detail_tables: Iterable[str] = DETAIL_TABLES
) -> DataFrame:
    """Write job and detail rows by role and scope. Return the job rows for all roles, with restricted values null.

    Files are written to `<role>/<table>/scope=<scope id>/`, and each file contains rows from only one scope.
    """
    jobs_df = checkpoint_dataframe(_build_job_overview(wh))
    job_columns = (
        "project_id",
        "actual_cost",
        "incidents",
        "opportunity_id",
        "longest_vendor_terms_days",
    )
    scope_counts = aggregate_by(
        jobs_df,
        **{role.folder: f"approx_count_distinct({role.scope_id})" for role in ROLES},
    ).first()

    def write_partitioned(role: Role, table: str, rows: DataFrame) -> None:
        name = f"roles.{role.folder}.{table}"
        output_df = with_columns(rows, scope=_SCOPE_FOLDER)
        if scope_counts[role.folder] > FEW_SCOPES:
            publication.write_scattered(name, output_df, "scope")
        else:
            # Unlike a repartition, a rebalance coalesces small partitions and splits skewed ones.
            publication.write(
                name,
                (
                    output_df.hint("rebalance", "scope")
                    if role.scope_column
                    else output_df
                ),
                ["scope"],
            )

    def write_jobs(role: Role) -> DataFrame:
        scoped_df = role.redact(
            jobs_df.selectExpr(f"{role.scope_id} AS scope_id", *job_columns).filter(
                "scope_id IS NOT NULL"
            )
        )
        write_partitioned(role, "projects", scoped_df)
        return with_columns(scoped_df, role=quoted(role.name))

    def write_details(task: tuple[Role, str]) -> None:
        role, table = task
        write_partitioned(
            role, table.partition(".")[2], get_scoped_table(wh, role, table)
        )

    parallel_map(
        wh.spark,
        write_details,
        [
            (role, table)
            for table in detail_tables
            for role in ROLES
            if role.may_read(table)
        ],
    )
    return union_by_name(parallel_map(wh.spark, write_jobs, ROLES)).select(
        "role", "scope_id", *job_columns
    )


def compute_scoped_kpis(wh: Warehouse) -> DataFrame:
    """Compute KPIs per role and scope. Additive measures are summed first, and ratios are derived from the sums."""
    active_df = wh["metrics.project_position"].filter(terms.IS_ACTIVE)
    delivery_aggs = {
        "delivered": f"count_if({IS_DELIVERED})",
        "on_time": f"count_if({IS_ON_TIME})",
    }
    jobs_df = left_join_all(
        wh["staging.projects"].select("project_id", "business_unit", "pm_employee_id"),
        [
            active_df.select(
                "project_id", "revised_contract_value", "projected_profit"
            ),
            wh["metrics.safety_by_project"].select(
                "project_id", "recordables_all", "hours_all"
            ),
            aggregate_by(wh["metrics.po_line_status"], "project_id", **delivery_aggs),
        ],
        "project_id",
    )
    sales_df = wh["metrics.win_rate_by_unit"].select(
        "business_unit", "weighted_open_amount"
    )
    company_scopes = [
        (role.name, COMPANY_SCOPE, True) for role in ROLES if role.scope_column is None
    ]
    input_dfs = [
        _explode_by_role(jobs_df, ROLES),
        _explode_by_role(
            sales_df, [role for role in ROLES if SALES not in role.barred]
        ),
        create_literal_df(
            wh.spark, company_scopes, "role string, scope_id string, is_company boolean"
        ),
    ]
    kpis_df = aggregate_by(
        union_by_name(input_dfs),
        ["role", "scope_id"],
        project_count="count(project_id)",
        active_contract_value=total("revised_contract_value"),
        projected_margin=safe_divide(
            "sum(projected_profit)", "sum(revised_contract_value)"
        ),
        on_time_rate=safe_divide("sum(on_time)", "sum(delivered)"),
        trir_all=mask_by_role(
            incident_rate("sum(recordables_all)", "sum(hours_all)"), SAFETY
        ),
        weighted_open_amount=mask_by_role(
            f"coalesce({total('weighted_open_amount', scale=4)}, 0)", SALES
        ),
        is_company="bool_or(is_company)",
    )
    return kpis_df.filter("project_count > 0 OR is_company").drop("is_company")


def scoped_aging(wh: Warehouse) -> DataFrame:
    """Aggregate open payables and receivables by role, scope and aging bucket in one pass over the open items."""
    open_items_df = _with_job_scopes(wh, get_open_items(wh))
    return aggregate_by(
        open_items_df, ["role", "scope_id", "ledger", "aging_bucket"], **AGING_TOTALS
    )


def scoped_vendors(wh: Warehouse) -> DataFrame:
    """Compute vendor scorecards per role and scope in one pass over the purchase order lines."""
    po_lines_df = _with_job_scopes(wh, wh["metrics.po_line_status"])
    return aggregate_by(
        po_lines_df, ["role", "scope_id", "vendor_name"], **VENDOR_SCORES
    )


def mask_by_role(value: Sql, topic: RestrictedTopic) -> Sql:
    """Return an expression that masks the value with null unless the row's `role` can access the topic."""
    return f"if({is_in('role', (role.name for role in ROLES if topic not in role.barred))}, {value}, NULL)"


def _with_job_scopes(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Explode each row into one per role, scoped by its job. Rows with no matching job get only the company scope."""
    jobs_df = wh["staging.projects"].select(
        "project_id", "business_unit", "pm_employee_id"
    )
    return _explode_by_role(lookup(rows, jobs_df, "project_id", salted=True), ROLES)


def _explode_by_role(rows: DataFrame, roles: Iterable[Role]) -> DataFrame:
    scope_structs = ", ".join(
        f"struct({quoted(role.name)} AS role, {role.scope_id} AS scope_id)"
        for role in roles
    )
    return rows.selectExpr("*", f"inline(array({scope_structs}))").filter(
        "scope_id IS NOT NULL"
    )


def _build_job_overview(wh: Warehouse) -> DataFrame:
    costs_df, invoices_df, incidents_df = wh.fetch(DETAIL_TABLES).values()
    aggregate_dfs = [
        aggregate_by(costs_df, "project_id", actual_cost=total("amount")),
        aggregate_by(incidents_df, "project_id", incidents="count(*)"),
        aggregate_by(
            invoices_df,
            "project_id",
            longest_vendor_terms_days=f"max({days_between('invoice_date', 'due_date')})",
        ),
    ]
    jobs_df = wh["staging.projects"].select(
        "project_id", "business_unit", "pm_employee_id", "opportunity_id"
    )
    return zero_if_null(
        left_join_all(jobs_df, aggregate_dfs, "project_id"), "actual_cost", "incidents"
    )
