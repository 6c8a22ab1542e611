"""Reports about employees, their offices and the customers they serve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diecast.functions.money import total
from diecast.functions.text import ci, full_name, text_differs, text_equals
from diecast.operators.relations import book, column, key_set, office_cities, rep_set, sort_small, staff
from diecast.plans.accounts import MONEY, paid_totals
from diecast.plans.payments import payments_per_customer
from diecast.session import shared_dir
from diecast.sources.tables import SalesTables


def _unassigned_in_country(tables: SalesTables, country: str) -> DataFrame:
    """Employees of offices in ``country`` who are nobody's sales rep."""
    offices = office_cities(tables.offices).where(text_equals("country", country))
    return staff(tables, offices).join(rep_set(tables.customers), "employeeNumber", "left_anti")


def unassigned_staff_names(tables: SalesTables, country: str = "Japan") -> DataFrame:
    """Office city and full name of employees in ``country`` without customers.

    Columns: department, employee_name.
    """
    return _unassigned_in_country(tables, country).select(
        F.col("city").alias("department"), full_name().alias("employee_name")
    )


def unassigned_staff(tables: SalesTables, country: str = "USA") -> DataFrame:
    """Full employee rows of offices in ``country`` who have no customers.

    Returns the employees rows unchanged, every column in table order.
    """
    employees = tables.employees
    offices = tables.offices.where(text_equals("country", country)).select("officeCode")
    return (
        employees.join(offices, "officeCode", "left_semi")
        .join(rep_set(tables.customers), "employeeNumber", "left_anti")
        .select(*map(column, employees.columns))
    )


def staff_without_payments(tables: SalesTables, office: int = 6) -> DataFrame:
    """Employees of office ``office`` none of whose customers made a dated
    payment; employees without customers qualify too.

    The office code is read as a number, so ``'06'`` is office 6 and a code
    such as ``'7B'`` or ``'6D'`` is no office number at all. Dated payments
    are first reduced to their customers, so a customer with very many of
    them is one row per task before anything is shuffled.

    Returns the employees rows unchanged, every column in table order.
    """
    employees = tables.employees
    in_office = employees.where(
        F.col("officeCode").try_cast("decimal(38,10)") == F.lit(office)
    )
    their_customers = tables.customers.select(
        "customerNumber", F.col("salesRepEmployeeNumber").alias("employeeNumber")
    ).join(key_set(in_office, "employeeNumber"), "employeeNumber", "left_semi")
    paid = key_set(tables.payments.where(F.col("paymentDate").isNotNull()), "customerNumber")
    paid_reps = key_set(their_customers.join(paid, "customerNumber", "left_semi"), "employeeNumber")
    return in_office.join(paid_reps, "employeeNumber", "left_anti").select(*map(column, employees.columns))


def office_headcount(tables: SalesTables) -> DataFrame:
    """Employees per office, shown by the office's city; largest first.

    Two offices in one city stay two rows; offices without staff are absent.

    Columns: department, num_of_employees.
    """
    per_office = tables.employees.groupBy("officeCode").agg(
        F.count_distinct("employeeNumber").alias("num_of_employees")
    )
    counted = (
        tables.offices.select("officeCode", "city")
        .join(per_office, "officeCode")
        .select(F.col("city").alias("department"), "num_of_employees")
    )
    return sort_small(counted, F.desc("num_of_employees"), "department")


def branch_directory(tables: SalesTables) -> DataFrame:
    """Every employee with their office city, by city then last name.

    Both sort keys ignore case and accents, so ``Tokyo`` and ``tokyo`` list
    together; NULL names come first.

    Columns: branch, first_name, last_name.
    """
    return (
        staff(tables)
        .select(
            F.col("city").alias("branch"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
        )
        .orderBy(
            F.asc_nulls_first(ci("branch")),
            F.asc_nulls_first(ci("last_name")),
            "branch",
            "last_name",
            "first_name",
        )
    )


def staff_with_boss(tables: SalesTables, exclude_title: str = "Sales Rep") -> DataFrame:
    """Employees with another (non-NULL) title and their boss's full name.

    The boss is found with a left self join, so employees without a boss
    stay with a NULL boss.

    Columns: first_name, last_name, job_title, boss.
    """
    employees = tables.employees
    bosses = employees.select(
        F.col("employeeNumber").alias("reportsTo"), full_name().alias("boss")
    )
    return (
        employees.where(text_differs("jobTitle", exclude_title))
        .select("firstName", "lastName", "jobTitle", "reportsTo")
        .join(bosses, "reportsTo", "left")
        .select(
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            F.col("jobTitle").alias("job_title"),
            "boss",
        )
    )


def cities_by_rep_load(tables: SalesTables, n_customers: int = 5) -> DataFrame:
    """Office cities with at least one employee who has exactly
    ``n_customers`` customers.

    A rep's load is counted on customers with a partial aggregate; cities
    equal ignoring case and accents are one row, shown as the byte-least
    spelling among the qualifying offices.

    Columns: office_city.
    """
    employees = tables.employees
    if n_customers > 0:
        loads = (
            tables.customers.where(F.col("salesRepEmployeeNumber").isNotNull())
            .groupBy(F.col("salesRepEmployeeNumber").alias("employeeNumber"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") == F.lit(n_customers))
            .select("employeeNumber")
        )
        loaded = employees.join(loads, "employeeNumber", "left_semi")
    elif n_customers == 0:
        loaded = employees.join(rep_set(tables.customers), "employeeNumber", "left_anti")
    else:
        # No employee has a negative number of customers.
        loaded = employees.where(F.lit(False))
    offices = tables.offices.join(key_set(loaded, "officeCode"), "officeCode", "left_semi")
    return offices.groupBy(ci("city")).agg(F.min("city").alias("office_city")).select(
        "office_city"
    )


def office_city_summary(tables: SalesTables) -> DataFrame:
    """One line per office city: staff, customers served and money received.

    Every city of ``offices`` appears, with or without staff. Money is summed
    per customer, then per rep, then per city, so each join meets one row
    per key of its parent table; customers are reached through their
    current rep. Customer numbers are unique, so counting a rep's customer
    rows counts distinct customers.

    Columns: office, num_employees, num_customers, total_money.
    """
    per_customer = payments_per_customer(tables.payments).select("customerNumber", "money")
    per_rep = (
        tables.customers.select(
            "customerNumber", F.col("salesRepEmployeeNumber").alias("employeeNumber")
        )
        .where(F.col("employeeNumber").isNotNull())
        .join(per_customer, "customerNumber", "left")
        .groupBy("employeeNumber")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("money").alias("money"),
        )
    )
    cities = office_cities(tables.offices)
    per_city = (
        tables.employees.select("employeeNumber", "officeCode")
        .join(cities.select("officeCode", "cityKey"), "officeCode")
        .join(per_rep, "employeeNumber", "left")
        .groupBy("cityKey")
        .agg(
            F.count_distinct("employeeNumber").alias("num_employees"),
            F.sum("customers").alias("num_customers"),
            total("money").alias("total_money"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        cities.select("cityKey")
        .distinct()
        .join(per_city, "cityKey", "left")
        .select(
            F.col("cityKey").alias("office"),
            F.coalesce("num_employees", zero).alias("num_employees"),
            F.coalesce("num_customers", zero).cast("bigint").alias("num_customers"),
            "total_money",
        )
    )


def rep_chain(tables: SalesTables) -> DataFrame:
    """Every employee with all bosses up to the top.

    Each round appends to a chain the chain of its last boss, which doubles
    its length, so even very long chains take few rounds. A chain ends at the
    top, at a boss who is not on file, or before it would come back to
    someone; ``has_loop`` marks the last case.

    Columns: employeeNumber, firstName, lastName, boss_numbers, boss_names,
    has_loop.
    """
    employees = tables.employees.select("employeeNumber", "firstName", "lastName", "reportsTo")
    shared_dir(employees.sparkSession)
    boss = F.struct(F.col("employeeNumber").alias("number"), full_name().alias("name"))
    bosses = employees.select(F.col("employeeNumber").alias("next"), boss.alias("boss"))
    chains = (
        employees.join(bosses, F.col("reportsTo") == F.col("next"), "left")
        .select(F.col("employeeNumber").alias("at"), "next",
                F.array_compact(F.array("boss")).alias("chain"))
    )
    numbers = F.concat(F.array("at"), F.col("chain.number"))
    while True:
        # A chain that has come back to someone holds all it will ever need.
        looped = F.size(F.array_distinct(numbers)) < F.size(numbers)
        chains = chains.withColumn("next", F.when(~looped, F.col("next"))).checkpoint()
        if chains.where("next IS NOT NULL").isEmpty():
            break
        onward = chains.select(F.col("at").alias("from"), F.col("next").alias("then"), F.col("chain").alias("more"))
        chains = chains.join(onward, F.col("next") == F.col("from"), "left").select(
            "at", F.col("then").alias("next"),
            F.concat("chain", F.coalesce("more", F.array().cast(chains.schema["chain"].dataType))).alias("chain"))
    # People up to the first one who is there already.
    seen = F.transform(numbers, lambda n, i: F.array_position(numbers, n) <= i)
    until = F.array_position(seen, True)
    chains = chains.select("at", (until > 0).alias("has_loop"), F.when(
        until > 0, F.slice("chain", 1, F.greatest(until - 2, F.lit(0)).cast("int"))).otherwise(F.col("chain")).alias("chain"))
    return employees.join(chains, F.col("employeeNumber") == F.col("at")).select(
        "employeeNumber", "firstName", "lastName", F.col("chain.number").alias("boss_numbers"),
        F.col("chain.name").alias("boss_names"), "has_loop")


def team_receipts(tables: SalesTables) -> DataFrame:
    """Payments received by each employee's own customers, and by those of
    everyone below them.

    Payments are added up per rep first. Each rep's sum then goes to all
    bosses above, so the work grows with the levels of staff, not with
    payments. In a loop of bosses everyone is below everyone else, once.

    Columns: employeeNumber, firstName, lastName, own_receipts, team_size,
    team_receipts.
    """
    zero = F.lit(0).cast(MONEY)
    own = (
        book(tables.customers).join(paid_totals(tables), "customerNumber")
        .groupBy("employeeNumber").agg(F.sum("paid").cast(MONEY).alias("own"))
    )
    staffed = (
        rep_chain(tables).select("employeeNumber", "firstName", "lastName", "boss_numbers")
        .join(own, "employeeNumber", "left")
        .withColumn("own_receipts", F.coalesce("own", zero))
    )
    teams = (
        staffed.select(F.explode("boss_numbers").alias("boss"), "own_receipts")
        .groupBy("boss").agg(F.count("*").alias("size"), F.sum("own_receipts").alias("below"))
    )
    return staffed.join(teams, F.col("employeeNumber") == F.col("boss"), "left").select(
        "employeeNumber", "firstName", "lastName", "own_receipts",
        F.coalesce("size", F.lit(0)).cast("bigint").alias("team_size"),
        (F.col("own_receipts") + F.coalesce("below", zero)).cast(MONEY).alias("team_receipts"))
