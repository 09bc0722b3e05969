"""Market analytics: segment size, geographic distribution, activities and ownership."""
