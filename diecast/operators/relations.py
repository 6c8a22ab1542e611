"""Building blocks the reports share: who serves whom, and through which office.

Each returns a lazy DataFrame. They follow the many-to-one references of the
sales tables (order line -> order -> customer -> sales rep -> office), and
they keep fact tables narrow and pre-aggregated before any shuffle, so a hot
customer or product never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diecast.functions.text import ci, text_equals
from diecast.sources.schemas import SCHEMAS
from diecast.sources.tables import SalesTables


#: Rows that a task gets, about, when a large table is dealt out by a key.
ROWS_PER_TASK = 500_000


def column(name: str) -> Column:
    """The column of exactly this name, which may hold dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def key_set(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Distinct non-NULL values of one column, as a one-column DataFrame.

    Used as the right side of semi and anti joins against fact tables. The
    distinct runs a map-side partial aggregate first, so a value held by a
    third of all rows leaves each map task once instead of once per row.
    """
    c = F.col(column)
    return df.where(c.isNotNull()).select(c.alias(name or column)).distinct()


def office_cities(offices: DataFrame) -> DataFrame:
    """Offices with ``cityKey``: one spelling per city, the byte-least one.

    Cities that are equal ignoring case and accents (``Tokyo``/``tokyo``,
    ``São Paulo``/``Sao Paulo``) share a key, so facts can later be grouped
    on this plain string with hash aggregation. ``offices`` is the one small
    fixed table, so the window runs over a handful of rows.
    """
    same_city = Window.partitionBy(ci("city"))
    return offices.select(
        "officeCode",
        "city",
        "state",
        "country",
        F.min("city").over(same_city).alias("cityKey"),
    )


def staff(tables: SalesTables, offices: DataFrame | None = None) -> DataFrame:
    """Employees joined to their office (only those whose office exists).

    Adds the office's ``city``, ``state``, ``country`` and ``cityKey`` to the
    employee's declared columns; others could carry the same names. Pass
    ``offices`` to restrict to some offices.
    """
    office = office_cities(tables.offices) if offices is None else offices
    return tables.employees.select(*SCHEMAS["employees"].names).join(office, "officeCode")


def book(customers: DataFrame) -> DataFrame:
    """Each customer with the employee number of their current sales rep."""
    return customers.select(
        "customerNumber",
        "customerName",
        F.col("salesRepEmployeeNumber").alias("employeeNumber"),
    )


def customer_offices(tables: SalesTables, offices: DataFrame | None = None) -> DataFrame:
    """Customers that reach an office through their current sales rep.

    One row per customer whose rep is in ``employees`` and whose rep's office
    is in ``offices`` (or in the given subset of offices): the customer's
    number and name, the rep's ``employeeNumber`` and office columns.
    """
    reps = staff(tables, offices).select(
        "employeeNumber", "officeCode", "city", "state", "country", "cityKey"
    )
    return book(tables.customers).join(reps, "employeeNumber")


def rep_cities(tables: SalesTables) -> DataFrame:
    """Each employee whose office exists, with the office's ``cityKey``.

    One row per employee: the parent side when per-rep rollups are carried
    up to office cities.
    """
    return staff(tables).select("employeeNumber", "cityKey")


def rep_set(customers: DataFrame) -> DataFrame:
    """Employee numbers that are the sales rep of at least one customer."""
    return key_set(customers, "salesRepEmployeeNumber", "employeeNumber")


def orders_with_line(
    tables: SalesTables, line: str, among: DataFrame | None = None
) -> DataFrame:
    """Order numbers with at least one line of a product line (case- and
    accent-blind on the line name).

    ``among`` (a DataFrame with ``orderNumber``) restricts the orders. The
    products of a line are few, so other lines leave where they are read,
    before the rest meets those orders.
    """
    line_products = tables.products.where(text_equals("productLine", line)).select(
        "productCode"
    )
    lines = tables.orderdetails.select("orderNumber", "productCode").join(line_products, "productCode", "left_semi")
    if among is not None:
        lines = lines.join(among.select("orderNumber"), "orderNumber", "left_semi")
    return key_set(lines, "orderNumber")


def sort_small(df: DataFrame, *order) -> DataFrame:
    """Sort a result whose size is bounded by a fixed, small table.

    Results with one row per office, city or calendar month cannot grow
    with the data. They are gathered into one task and sorted there, which
    saves the sampling job and the range shuffle of a distributed sort.
    Never use it for results that grow with the facts.
    """
    return df.coalesce(1).orderBy(*order)


def rows_at_extreme(df: DataFrame, column: str, which: str = "max") -> DataFrame:
    """Rows of ``df`` whose ``column`` equals its greatest (or least) value.

    The extreme is a scalar subquery: a partial aggregate per task, one value
    to the driver's planner, then a second, filtered scan. Ties are all kept;
    an empty or all-NULL column gives no rows.
    """
    agg: Column = F.max(column) if which == "max" else F.min(column)
    return df.where(F.col(column) == df.agg(agg).scalar())


def tasks_for(rows: DataFrame) -> int:
    """How many tasks to deal ``rows`` out to.

    A task's share, and the memory that it takes, stays the same however
    large the table grows. Counting the rows of a Parquet table reads no
    more than the files' footers.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(cores, 1 + rows.count() // ROWS_PER_TASK)


def by_order(lines: DataFrame, *others: DataFrame) -> list[DataFrame]:
    """``lines`` and ``others`` dealt out by order number, to as many tasks
    as the lines need: joins and sums per order take no further shuffle."""
    tasks = tasks_for(lines)
    return [rows.repartition(tasks, "orderNumber") for rows in (lines, *others)]


def lines_once(lines: DataFrame) -> DataFrame:
    """``lines`` without copies, which are equal in order and product.

    The lines are dealt out by order, in which copies meet as well: what
    follows per order, a sum or a join, takes no further shuffle.
    """
    return by_order(lines)[0].dropDuplicates(["orderNumber", "productCode"])
