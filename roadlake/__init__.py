"""roadlake: road-traffic analytics on Spark.

Turns raw speed readings and incident reports into validated records,
derives congestion and incident measures, rolls them up over event-time
windows and loads bronze, silver and gold layers ending in a star schema.
Every transform is a ``DataFrame -> DataFrame`` function that accepts batch
or streaming input; catalogues, thresholds and storage are passed in.
"""

__version__ = "0.1.0"
