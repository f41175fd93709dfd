-- uses: snapshot
SELECT * FROM snapshot_members
