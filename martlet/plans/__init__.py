"""The retail mart: staging, histories, dimensions, the sales fact, reports, checks and refreshes."""
