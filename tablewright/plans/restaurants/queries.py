"""Entry points that run each restaurant job end to end on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.restaurants import menus, pay
from tablewright.plans.workspace import Workspace
from tablewright.sources.raw import read_raw


def restaurant_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row per food that a restaurant serves."""
    workspace = Workspace(spark, data_dir)
    return menus.store_foods(
        workspace.raw("restaurant"), workspace.dataset("restaurants")
    )


def frequent_food_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four foods served by at least 1% of restaurants."""
    return menus.find_frequent_food_sets(read_raw(spark, data_dir, "restaurant"))


def similar_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurant pairs with near-duplicate menus."""
    return menus.find_similar_menus(read_raw(spark, data_dir, "restaurant"))


def menu_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants by menu into up to eight cuisine groups."""
    return menus.cluster_menus(read_raw(spark, data_dir, "restaurant"))


def average_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the mean salary of each employer as an exact decimal."""
    workspace = Workspace(spark, data_dir)
    return pay.store_average_salary(
        workspace.raw("employee"), workspace.dataset("restaurants")
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quantiles per employer and overall."""
    return pay.estimate_salary_quantiles(read_raw(spark, data_dir, "employee"))


def custom_group_salary_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employer's median salary and median absolute deviation using a custom Python reducer."""
    return pay.compute_salary_spread(read_raw(spark, data_dir, "employee"))


def restaurant_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute menu size, headcount and payroll per restaurant."""
    return pay.compute_payrolls(
        read_raw(spark, data_dir, "restaurant"), read_raw(spark, data_dir, "employee")
    )


def salary_by_food(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the restaurant count, headcount and mean salary per food."""
    return pay.compute_salary_by_food(
        read_raw(spark, data_dir, "restaurant"), read_raw(spark, data_dir, "employee")
    )
