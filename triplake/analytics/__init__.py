"""Reports on revenue, demand, routes and data quality."""
