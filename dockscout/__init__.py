"""Find sites for new bike-share stations from taxi trips, bike rides and zone layers using Spark."""

__version__ = "0.1.0"
