"""Machine learning on the Silver layer: feature engineering, fraud classification and behavioural segmentation."""
