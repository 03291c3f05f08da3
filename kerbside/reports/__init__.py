"""Reports on revenue, demand, fares, drivers, passengers and ride lifecycles."""
