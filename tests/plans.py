"""Reading physical plans."""

import re

from pyspark.sql import DataFrame


def get_query_plan(frame: DataFrame) -> str:
    explainer = frame.sparkSession._jvm.PythonSQLUtils
    return explainer.explainString(frame._jdf.queryExecution(), "formatted")


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def find_column_shuffles(column: str, plan: str) -> list[str]:
    return re.findall(rf"^\(\d+\) Exchange\nInput .*\b{column}#.*", plan, re.MULTILINE)
