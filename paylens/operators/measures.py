"""Validation and conversion of body and temperature readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.columns import python_round1

# Body-mass index category cut points (kg/m², upper bounds, exclusive).
BMI_CATEGORIES = ((18.5, "Underweight"), (24.9, "Normal weight"), (29.9, "Overweight"))
BMI_TOP_CATEGORY = "Obese"
# Accepted ranges, exclusive at both ends.
WEIGHT_KG_RANGE = (0.0, 220.0)
HEIGHT_M_RANGE = (0.5, 2.5)


def _finite(c):
    return c.isNotNull() & ~F.isnan(c)


def bmi_classify(readings: DataFrame, weight: str = "weight_kg", height: str = "height_m"
                 ) -> DataFrame:
    """Add ``valid, bmi, category``; invalid rows keep their values with NULL results.

    BMI is rounded to one place as Python's ``round`` does, and the category is
    read from the rounded value.
    """
    w, h = F.col(weight), F.col(height)
    valid = (_finite(w) & _finite(h) & (w > WEIGHT_KG_RANGE[0]) & (w < WEIGHT_KG_RANGE[1])
             & (h > HEIGHT_M_RANGE[0]) & (h < HEIGHT_M_RANGE[1]))
    bmi = F.when(valid, python_round1(w / (h * h)))
    category = F.lit(BMI_TOP_CATEGORY)
    for limit, name in reversed(BMI_CATEGORIES):
        category = F.when(F.col("bmi") < limit, F.lit(name)).otherwise(category)
    return (readings.withColumn("valid", F.coalesce(valid, F.lit(False)))
            .withColumn("bmi", bmi)
            .withColumn("category", F.when(F.col("bmi").isNotNull(), category)))


def temperature_convert(readings: DataFrame, value: str = "value", unit: str = "unit"
                        ) -> DataFrame:
    """Add ``valid, celsius, fahrenheit, kelvin`` for readings in C or F (any case).

    Converted values are rounded to one place as Python does; kelvin from a
    Fahrenheit reading uses the rounded Celsius value.
    """
    v, u = F.col(value), F.upper(F.col(unit))
    valid = F.coalesce(_finite(v) & u.isin("C", "F"), F.lit(False))
    c_from_f = python_round1((v - 32) * 5 / 9)
    celsius = F.when(valid, F.when(u == "C", v).otherwise(c_from_f))
    fahrenheit = F.when(valid, F.when(u == "C", python_round1(v * 9 / 5 + 32)).otherwise(v))
    kelvin = F.when(valid, F.when(u == "C", python_round1(v + 273.15))
                    .otherwise(python_round1(c_from_f + 273.15)))
    return readings.select("*", valid.alias("valid"), celsius.alias("celsius"),
                           fahrenheit.alias("fahrenheit"), kelvin.alias("kelvin"))
