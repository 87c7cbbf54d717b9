"""Consumer models: response propensity, age estimation, segmentation and recommendations."""
