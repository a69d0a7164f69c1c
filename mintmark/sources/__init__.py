"""Data sources: landed tables, API responses, the portfolio file and tracking lists."""
