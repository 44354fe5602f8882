"""Regression of arrival delay on ground delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Predictors whose squared correlation is this close to 1 are collinear up to floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_delay_carryover(flights: DataFrame, min_flights: int = 30) -> DataFrame:
    """Fit a least squares regression of arrival delay on departure delay and taxi-out time for each carrier.

    With two predictors the normal equations have a closed form, so one pass of numerically stable covariances fits
    all carriers at once. The fit is null if a predictor is constant or the two are collinear.
    """
    moments = (
        flights.selectExpr(
            "Reporting_Airline",
            "DepDelayMinutes AS x",
            "TaxiOut AS z",
            "ArrDelayMinutes AS y",
        )
        .groupBy(F.col("Reporting_Airline").alias("airline"))
        .agg(
            F.count("*").alias("flights"),
            *(F.expr(f"avg({a}) AS mean_{a}") for a in "xzy"),
            *(
                F.expr(f"covar_pop({a}, {b}) AS {a}{b}")
                for a, b in ("xx", "zz", "yy", "xz", "xy", "zy")
            ),
        )
        .filter(f"flights >= {min_flights}")
    )
    determinant = f"if(xx * zz - xz * xz > {_COLLINEARITY_TOLERANCE} * xx * zz, xx * zz - xz * xz, NULL)"
    slopes = moments.selectExpr(
        "*",
        f"(xy * zz - zy * xz) / {determinant} AS dep_delay_slope",
        f"(zy * xx - xy * xz) / {determinant} AS taxi_out_slope",
    )
    return slopes.selectExpr(
        "airline",
        "flights",
        "mean_y - dep_delay_slope * mean_x - taxi_out_slope * mean_z AS intercept",
        "dep_delay_slope",
        "taxi_out_slope",
        "try_divide(dep_delay_slope * xy + taxi_out_slope * zy, yy) AS r_squared",
    )
