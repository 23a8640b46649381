"""Support for serving the warehouse tables from a relational database."""
