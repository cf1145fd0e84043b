"""News pipeline: builds cleaned articles and reports from raw feed responses and stored pages."""
