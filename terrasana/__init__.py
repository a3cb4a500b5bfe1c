"""terrasana: place, climate and health analytics on Spark.

The package reads raw place extracts and weather service responses, selects the
largest places of every state, reduces climate and daily series to seasonal
means, loads five keyed warehouse tables incrementally and computes the health
and climate reports built on them. Every job is a lazy DataFrame plan; nothing
is collected to the driver except tiny per-run control values.
"""

__all__ = ["schemas", "session"]
