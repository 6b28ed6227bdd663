SELECT id, severity, if(('0x' || md5('42:' || id)[:8])::BIGINT / pow(16, 8) < 0.2, 'test', 'train') AS split_name
FROM ${ml/ml_training_vectors}
