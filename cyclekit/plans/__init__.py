"""Jobs built from the operators: cleaning pipelines, profiles and trip analytics."""
