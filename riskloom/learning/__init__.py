"""Machine learning models: classifiers, risk drivers, segmentation and calibration."""
