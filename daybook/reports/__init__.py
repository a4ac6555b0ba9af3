"""Revenue, customer and product reports that require the fact table rather than its rollups."""
