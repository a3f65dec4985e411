"""Vehicle tracking: from raw position feeds to safety counts, geofences and a dashboard."""
