SELECT late_band, sellers FROM review_by_late_band
