"""Seed data for the reference tables of a new installation."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ritornello.schema import SPECS

# Default payment methods. Here and below, IDs are assigned in the order listed, starting at 1.
METHODS = ("Tarjeta", "PayPal", "Yape", "Plin", "Transferencia")

# Default markets: country, country code and currency.
MARKETS = (
    ("Estados Unidos", "US", "USD"),
    ("España", "ES", "EUR"),
    ("México", "MX", "MXN"),
    ("Perú", "PE", "PEN"),
    ("Colombia", "CO", "COP"),
    ("Argentina", "AR", "ARS"),
)

# Default plans: name, trial days, maximum concurrent sessions, and local prices in `MARKETS` order.
PLANS = (
    (
        "Premium Estudiante",
        0,
        1,
        ("5.99", "4.99", "59.00", "8.90", "6400.00", "799.00"),
    ),
    (
        "Premium Individual",
        0,
        1,
        ("10.99", "9.99", "119.00", "16.90", "12900.00", "1800.00"),
    ),
    ("Premium Duo", 0, 2, ("14.99", "12.99", "159.00", "24.90", "17900.00", "2500.00")),
    (
        "Premium Familiar",
        0,
        4,
        ("16.99", "14.99", "189.00", "29.90", "21900.00", "3200.00"),
    ),
    (
        "Premium Anual",
        0,
        1,
        ("99.99", "89.99", "999.00", "149.00", "99900.00", "14900.00"),
    ),
)


def seed_catalogs(spark: SparkSession) -> dict[str, DataFrame]:
    """Return the four reference tables keyed by name, for use with `tables.replace(**seed_catalogs(spark))`."""
    rows_by_table = {
        "payment_methods": [
            (method_id, name, True) for method_id, name in enumerate(METHODS, 1)
        ],
        "markets": [
            (market_id, *market) for market_id, market in enumerate(MARKETS, 1)
        ],
        "service_plans": [
            (plan_id, *plan) for plan_id, (*plan, _) in enumerate(PLANS, 1)
        ],
        "plan_prices": [
            (plan_id, market_id, Decimal(price))
            for plan_id, (*_, prices) in enumerate(PLANS, 1)
            for market_id, price in enumerate(prices, 1)
        ],
    }
    return {
        name: spark.createDataFrame(rows, SPECS[name].ddl)
        for name, rows in rows_by_table.items()
    }
