WITH gold AS ${plans/gold_rows}
SELECT * FROM ${ml/vectors_of_gold}
