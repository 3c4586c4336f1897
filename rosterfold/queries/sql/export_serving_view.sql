-- uses: serving_documents
SELECT * FROM serving_documents
