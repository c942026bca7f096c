"""Unit conversions for gas concentrations at 25 °C and 1 atm."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Molar volume of an ideal gas at 25 °C and 1 atm, in litres per mole.
MOLAR_VOLUME_25C = 24.45

# Molar masses in g/mol.
MOLAR_MASS = {"CO": 28.01, "O3": 48.00, "NO2": 46.01, "SO2": 64.07}


def ppm_to_ppb(value: Column) -> Column:
    return value.cast("double") * F.lit(1000.0)


def to_mass_concentration(value: Column, pollutant: str) -> Column:
    """ppb to µg/m³ (or ppm to mg/m³): value x molar mass / 24.45."""
    return value.cast("double") * F.lit(MOLAR_MASS[pollutant]) / F.lit(MOLAR_VOLUME_25C)
