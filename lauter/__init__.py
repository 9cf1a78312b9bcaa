"""Landing, Bronze, Silver and Gold layers for paginated JSON feeds, built on PySpark."""
