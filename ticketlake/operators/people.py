"""People who may be stored twice, and the names behind the ids of tickets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Single characters that may differ between two names of one person.
MOST_EDITS = 2


def comparable_name(name: Column) -> Column:
    """A name in lower case, without outer white space and with single spaces inside."""
    return F.btrim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def shortened(name: Column) -> Column:
    """Hashes of a name and of what is left without any one or two of its characters."""

    def without(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda k: F.concat(F.left(text, k - 1), F.substring(text, k + 1, F.length(text))))

    once = F.array_distinct(without(name))
    texts = F.concat(F.array(name), once, F.flatten(F.transform(once, without)))
    return F.array_distinct(F.transform(texts, lambda text: F.xxhash64(text)))


def duplicate_people(employees: DataFrame) -> DataFrame:
    """Pairs of ids in `employees` (employee_id, employee_name) whose names differ in two characters at most.

    Two such names are equal once up to two characters are taken from each.  So names meet only where a
    shortened form is the same, and no others are compared.  The forms grow with the square of a name's
    length."""
    people = employees.withColumn("plain", comparable_name(F.col("employee_name"))).where("plain <> ''")
    forms = people.select("plain").distinct().select("plain", F.explode(shortened(F.col("plain"))).alias("form"))
    others = forms.withColumnRenamed("plain", "other_plain")
    alike = forms.join(others, "form").where("plain <= other_plain").select("plain", "other_plain").distinct()
    distance = F.levenshtein("plain", "other_plain")
    alike = alike.withColumn("distance", distance).where(F.col("distance") <= MOST_EDITS)
    # Both orders of two different names, since the smaller id may have either.
    both = alike.unionByName(alike.where("plain < other_plain").select(
        F.col("other_plain").alias("plain"), F.col("plain").alias("other_plain"), "distance"
    ))
    second = people.select(
        F.col("employee_id").alias("other_id"), F.col("employee_name").alias("other_name"), F.col("plain").alias("other_plain")
    )
    return both.join(people, "plain").join(second, "other_plain").where("employee_id < other_id").select(
        "employee_id", "other_id", F.col("employee_name").alias("name"), "other_name", "distance"
    )


def ticket_report(tickets: DataFrame, employees: DataFrame, members: DataFrame) -> DataFrame:
    """Each ticket with the stored names of its people and the teams of its assignee and reporter."""
    teams = members.groupBy("member").agg(F.collect_set("team").alias("teams"))
    for role in ("creator", "assignee", "reporter"):
        names = employees.select(F.col("employee_id").alias(role), F.col("employee_name").alias(f"{role}_name"))
        tickets = tickets.join(names, role, "left")
    for role in ("assignee", "reporter"):
        tickets = tickets.join(teams.toDF(role, f"{role}_teams"), role, "left")
    none = F.array().cast("array<string>")
    both = F.concat(F.coalesce("assignee_teams", none), F.coalesce("reporter_teams", none))
    concerned = F.array_sort(F.array_distinct(both))
    return tickets.select(
        "ticket_id", "project", "ticket_type", "ticket_status", "resolution", "creator_name", "assignee_name", "reporter_name",
        F.when(F.size(concerned) > 0, concerned).alias("teams"), "created_date", "due_date", "resolved_date",
    )
