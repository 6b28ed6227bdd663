SELECT id, infrastructure_count FROM ${plans/uncleaned_features}
